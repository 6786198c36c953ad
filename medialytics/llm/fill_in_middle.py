"""The fill-in-the-middle (FIM) transformation (Bavarian et al. 2022), using built-in functions and no shuffle.

A text is a sequence of units, such as code points or lines. ``regexp_count`` counts them, a hash of the document id
selects two split points, and a per-row regex captures the prefix, middle and suffix in one match. Its counted
quantifiers are possessive, so the match never backtracks and its stack usage does not grow with the text.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of, first_match
from medialytics.llm.arrays import sanitize_text
from medialytics.llm.identity import unpack_row_columns

# Unit regexes. Each matches at least one character of any remaining text and has no capturing groups.
CODE_POINT = r"(?s:.)"
GRAPHEME = r"\X"
WORD = r"\S++\s*+|\s++"
LINE = r"[^\n]++\n?+|\n"

# ``regexp_count`` keeps all matches in memory, so count units in chunks of this size and then count the remainder.
_RUN_UNITS = 128


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that start the three parts. None may overlap another or itself, or a split could create a false one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = self.marks()
        nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if nested or any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        ):
            raise ValueError("sentinels must differ and must not overlap")

    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    def parts(self, output: Column) -> tuple[Column, Column, Column]:
        """Extract the prefix, middle and suffix of a transformed text. Each runs from its sentinel to the next."""

        def extract_part(token: str) -> Column:
            part = F.substring_index(output, token, -1)
            for other in self.marks():
                part = F.substring_index(part, other, 1) if other != token else part
            return part

        return (
            extract_part(self.prefix),
            extract_part(self.middle),
            extract_part(self.suffix),
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from the ``output`` and ``form`` produced by :func:`fill_in_middle`."""
        return F.when(form == "plain", output).otherwise(F.concat(*self.parts(output)))


@dataclass(frozen=True)
class InfillSettings:
    """FIM settings: ``rate_pct`` percent of texts are transformed, and ``spm_pct`` percent of those put the suffix first."""

    unit: str = CODE_POINT
    rate_pct: int = 90
    spm_pct: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()


def fill_in_middle(
    documents: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Apply the FIM transformation to ``text``, and add ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. A plain text is unchanged and has null part
    lengths; a text is always plain if it is empty or contains a sentinel. Both split points are sampled uniformly
    from 0 to ``n_units``, and the middle is empty if they are equal.

    Null texts and null ids are treated as empty strings. Duplicate rows get the same result. Other columns are
    preserved unless their names collide with the added columns. Empty input gives an empty result.
    """
    sentinels = settings.sentinels
    text = F.col("text")
    form = F.col("form")
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256
    )
    hashed_df = documents.select(
        F.struct("*").alias("row"),
        sanitize_text("text").alias("text"),
        digest.alias("digest"),
    )
    hash_a, hash_b, rate_hash, spm_hash = (
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    )
    is_plain = (
        (rate_hash % 100 >= settings.rate_pct)
        | (text == "")
        | any_of(map(text.contains, sentinels.marks()))
    )
    annotated_df = hashed_df.withColumns(
        {
            "n_units": count_units(text, settings.unit),
            "form": first_match(
                {"plain": is_plain, "spm": spm_hash % 100 < settings.spm_pct}, "psm"
            ),
        }
    )

    split_points = [
        hash_value % (F.col("n_units") + 1) for hash_value in (hash_a, hash_b)
    ]
    pattern = _build_split_pattern(
        settings.unit, F.least(*split_points), F.greatest(*split_points)
    )
    prefix, suffix, middle = (
        _escape_replacement(token) + group
        for token, group in zip(sentinels.marks(), ("$1", "$3", "$2"))
    )
    replacement = F.when(form == "psm", prefix + suffix + middle).otherwise(
        suffix + prefix + middle
    )
    output = F.when(form == "plain", text).otherwise(
        F.regexp_replace(text, pattern, replacement)
    )
    lengths = [
        F.when(form != "plain", F.length(part).cast("long"))
        for part in sentinels.parts(text)
    ]
    new_columns = {
        "form": form,
        "n_units": F.col("n_units"),
        "prefix_chars": lengths[0],
        "middle_chars": lengths[1],
    }
    return annotated_df.withColumn("text", output).select(
        unpack_row_columns(documents, text=text, **new_columns)
    )


def count_units(text: Column, unit: str) -> Column:
    """Count the non-overlapping matches of ``unit`` in ``text``, from left to right."""
    chunk_pattern = f"(?:{unit}){{{_RUN_UNITS}}}+"
    remainder = F.regexp_replace(text, rf"\A(?:{chunk_pattern})*+", "")
    return F.regexp_count(text, F.lit(rf"\G{chunk_pattern}")).cast(
        "long"
    ) * _RUN_UNITS + F.regexp_count(remainder, F.lit(unit))


def _build_split_pattern(unit: str, middle_start: Column, middle_end: Column) -> Column:
    """Build a regex whose three groups capture the prefix, middle and suffix at the given unit offsets."""

    def build_group(count: Column) -> Column:
        return F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))

    return F.concat(
        F.lit(r"\A"),
        build_group(middle_start),
        build_group(middle_end - middle_start),
        F.lit("((?s:.*+))"),
    )


def _escape_replacement(token: str) -> str:
    """Escape ``token`` for a regex replacement string, including digits, which could extend a preceding group reference."""
    return re.sub(r"[\\$0-9]", r"\\\g<0>", token)
