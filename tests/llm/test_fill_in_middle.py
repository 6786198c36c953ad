import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from medialytics.llm.fill_in_middle import (
    CODE_POINT,
    GRAPHEME,
    LINE,
    WORD,
    InfillSettings,
    Sentinels,
    fill_in_middle,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, collect_records, values

SPLITTERS = {
    CODE_POINT: list,
    GRAPHEME: regex.compile(r"\X").findall,
    WORD: lambda text: list(filter(None, regex.split(r"(?a)(?<=\s)(?=\S)", text))),
    LINE: lambda text: list(filter(None, regex.split(r"(?<=\n)", text))),
}
OUTPUT_COLUMNS = ("doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars")


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, settings: InfillSettings
) -> dict:
    text, sentinels = text or "", settings.sentinels
    units = SPLITTERS[settings.unit](text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_hash_a, split_hash_b, rate_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels.marks())
        or rate_hash % 100 >= settings.rate_pct
    ):
        return dict(
            zip(OUTPUT_COLUMNS, (doc_id, text, "plain", len(units), None, None))
        )
    a, b = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map("".join, (units[:a], units[a:b], units[b:]))
    parts = {
        "p": sentinels.prefix + prefix,
        "s": sentinels.suffix + suffix,
        "m": sentinels.middle + middle,
    }
    form = "spm" if form_hash % 100 < settings.spm_pct else "psm"
    return dict(
        zip(
            OUTPUT_COLUMNS,
            (
                doc_id,
                "".join(map(parts.get, form)),
                form,
                len(units),
                len(prefix),
                len(middle),
            ),
        )
    )


@pytest.mark.parametrize(
    "settings",
    [
        *(InfillSettings(unit) for unit in SPLITTERS),
        InfillSettings(
            rate_pct=100, spm_pct=50, seed=7, sentinels=Sentinels("1$a", "2\\b", "3(c")
        ),
    ],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <S> b",
        "<<P<S<M",
        "$1 \\ $",
        "🙂" * 256,
        "\n" * 129,
        "é " * 128,
    ]
    rows = [*enumerate(texts * 12), (None, "no id"), (-5, "twice"), (-5, "twice")]
    result_df = fill_in_middle(documents(spark, rows), settings)
    assert_same_rows(
        collect_records(result_df.select(*OUTPUT_COLUMNS)),
        [reference_fill_in_middle(*row, settings) for row in rows],
    )
    assert set(values(result_df, "form")) == {"plain", "psm", "spm"}
    restored_df = result_df.select(
        settings.sentinels.restore(F.col("text"), F.col("form"))
    )
    assert values(restored_df, "*") == sorted(text or "" for _, text in rows)


@pytest.mark.parametrize("unit", [CODE_POINT, WORD, LINE])
def test_splits_text_with_millions_of_characters(spark, unit):
    row = (3, f"{generate_text(0, 3)} 🙂\n" * 300_000)
    settings = InfillSettings(unit, rate_pct=100)
    assert collect_records(
        fill_in_middle(documents(spark, [row]), settings).select(*OUTPUT_COLUMNS)
    ) == [reference_fill_in_middle(*row, settings)]


def test_preserves_extra_columns_and_replaces_conflicting_ones(spark):
    corpus_df = documents(spark, [(1, "some text", "en")]).withColumns(
        {"FORM": F.lit(0), "digest": F.lit("mine")}
    )
    [row] = collect_records(fill_in_middle(corpus_df))
    assert (row["lang"], row["row"], row["a.b"], row["digest"]) == (
        "en",
        "extra",
        "extra",
        "mine",
    )
    assert (
        "FORM" not in row
        and row["form"]
        == reference_fill_in_middle(1, "some text", InfillSettings())["form"]
    )
    assert collect_records(fill_in_middle(documents(spark, []))) == []


def test_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        fill_in_middle(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("ab", "bc", "d"), ("|p|", "<S>", "<M>")],
)
def test_rejects_empty_or_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
