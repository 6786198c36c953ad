"""An incremental trigram index of the service logs that narrows a search to candidate lines before pattern matching.

Lines are numbered on insert, independently of their IDs, and indexed by the byte trigrams of their lowercased text. A
search intersects the posting lists of its trigrams, rarest first, and is then evaluated only on the remaining lines.
The results are identical to those of a full scan.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.patterns import extract_required_literals
from medialytics.operators.joins import lookup_join, unseen
from medialytics.operators.postings import (
    GRAM_BYTES,
    SEGMENT_BITS,
    SEGMENT_LINES,
    build_ngram_postings,
    find_lines_with_all_terms,
)
from medialytics.sources.logs import logged_at
from medialytics.sources.store import AppendTable
from medialytics.workspace import (
    exists,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_task_count,
)

_BLOCK_BITS = 6
_ALTERNATIVE_KEY = ["search_id", "way"]
_SEARCH_SCHEMA = "search_kind string, search_text string, is_pattern boolean, ways array<array<string>>"


def build_literal_searches(texts: DataFrame, kind: str) -> DataFrame:
    """Build a literal substring search for each distinct, non-empty value of a single-column DataFrame."""
    text = F.col("search_text")
    distinct_texts = (
        texts.select(F.lower(texts.columns[0]).alias("search_text"))
        .filter(text != "")
        .distinct()
    )
    alternatives = F.array(F.array(text))
    return distinct_texts.withColumns(
        {"search_kind": F.lit(kind), "is_pattern": F.lit(False), "ways": alternatives}
    )


def build_regex_searches(
    spark: SparkSession, patterns: Sequence[str], kind: str = "pattern"
) -> DataFrame:
    """Build a search for each regular expression. Patterns are matched against lowercased lines in DOTALL mode."""
    return spark.createDataFrame(
        [(kind, text, True, extract_required_literals(text)) for text in set(patterns)],
        _SEARCH_SCHEMA,
    )


@dataclass(frozen=True)
class LogIndex:
    """A trigram index stored at ``path``. Searches use all their trigrams, or the ``grams_per_search`` rarest if set."""

    spark: SparkSession
    path: str
    grams_per_search: int | None = None

    def __post_init__(self) -> None:
        if exists(self.spark, f"{self.path}/postings"):
            raise ValueError(
                f"the index in {self.path} has an earlier layout; index the logs into a new folder"
            )

    @property
    def lines(self) -> AppendTable:
        """The indexed lines. Lines from plain files may share an ID, so the key includes a hash of the text."""
        schema = """
            block bigint, line_no bigint, line_id bigint, content bigint, log_file string, logged_at timestamp,
            message string"""
        return AppendTable(
            self.spark,
            f"{self.path}/lines",
            schema,
            ["line_id", "content"],
            bucket_by=["block"],
        )

    @property
    def postings(self) -> AppendTable:
        """The posting lists, one per hex-encoded trigram and segment."""
        schema = "gram string, segment bigint, gaps binary"
        return AppendTable(
            self.spark,
            f"{self.path}/packed_postings",
            schema,
            ["gram", "segment"],
            bucket_by=["gram"],
        )

    def add(self, logs: DataFrame) -> None:
        """Index new lines, leaving existing entries unchanged.

        Lines are written last, and orphaned postings are harmless, so an interrupted run can be safely
        retried.
        """
        key = self.lines.key
        hashed = logs.filter(F.isnotnull("message")).withColumn(
            "content", F.xxhash64("message")
        )
        new_lines = unseen(hashed, self.lines.read(self.lines.touched_by(logs)), key)
        new_lines = (
            new_lines.repartitionByRange(get_task_count(self.spark), *key)
            .dropDuplicates(key)
            .sortWithinPartitions(*key)
        )
        with scratch_scope():
            new_lines = materialize(_assign_line_numbers(new_lines))
            message_bytes = F.lower("message").cast("binary")
            postings = materialize(
                build_ngram_postings(new_lines.withColumn("data", message_bytes))
            )
            self.postings.append(postings)
            self._gram_counts.append(
                postings.groupBy("gram").agg(F.sum("lines").alias("lines"))
            )
            self.lines.append(
                new_lines.withColumns({"block": _block(), "logged_at": logged_at()})
            )

    def search(self, searches: DataFrame) -> DataFrame:
        """Return one row per match: search kind and text, ``line_id``, ``log_file``, timestamp and message."""
        line = F.lower("message")
        text = F.col("search_text")
        pattern = F.concat(F.lit("(?s)"), text)
        is_match = F.when(F.col("is_pattern"), F.rlike(line, pattern)).otherwise(
            line.contains(text)
        )
        return self.candidates(searches).filter(is_match).drop("is_pattern")

    def candidates(self, searches: DataFrame) -> DataFrame:
        """Return the candidate lines for each search, which may include false positives."""
        searches = materialize(
            searches.withColumn("search_id", F.monotonically_increasing_id())
        )
        vocabulary = materialize(self._known_terms())
        alternatives = materialize(self._ways(searches, vocabulary))
        query_terms = alternatives.select(F.explode("terms").alias("term")).distinct()
        query_grams, gram_metrics = materialize_with_metrics(
            lookup_join(vocabulary.drop("lines"), query_terms, ["term"], "left_semi"),
            slots=F.collect_set(self.postings.slot()),
        )
        postings = lookup_join(
            self.postings.read(self.postings.in_slots(gram_metrics["slots"])),
            query_grams,
            ["gram"],
            "inner",
        )
        hits, hit_metrics = materialize_with_metrics(
            find_lines_with_all_terms(alternatives, postings).withColumn(
                "block", _block()
            ),
            slots=F.collect_set(self.lines.slot()),
        )
        lines = lookup_join(
            self.lines.read(self.lines.in_slots(hit_metrics["slots"])),
            hits.drop("block"),
            ["line_no"],
            "inner",
        )
        candidates = lookup_join(lines, searches, ["search_id"], "inner")
        return candidates.select(
            "search_kind",
            "search_text",
            "is_pattern",
            "line_id",
            "log_file",
            "logged_at",
            "message",
        )

    @property
    def _gram_counts(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/gram_counts",
            "gram string, lines bigint",
            ["gram"],
        )

    def _known_terms(self) -> DataFrame:
        """Return each indexed ``gram`` and its ``lines`` count, with one row per prefix ``term``."""
        prefixes = F.array_distinct(
            F.array(
                *(F.substring("gram", 1, 2 * size) for size in range(1, GRAM_BYTES + 1))
            )
        )
        counts = (
            self._gram_counts.read().groupBy("gram").agg(F.sum("lines").alias("lines"))
        )
        return counts.withColumn("term", F.explode(prefixes))

    def _ways(self, searches: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Return the ``terms`` a line must contain to match each search alternative, rarest first.

        Each term is a full trigram, unless its literal is shorter than a trigram.
        """
        alternatives = searches.select(
            "search_id", F.posexplode("ways").alias("way", "texts")
        )
        texts = F.when(F.size("texts") > 0, F.col("texts")).otherwise(
            F.array(F.lit(""))
        )
        literals = alternatives.select(
            *_ALTERNATIVE_KEY, F.explode(texts.cast("array<binary>")).alias("data")
        )
        positions = F.sequence(
            F.lit(1), F.greatest(F.length("data") - GRAM_BYTES + 1, F.lit(1))
        )
        term = F.hex(F.substring("data", F.col("place"), GRAM_BYTES)).alias("term")
        query_terms = (
            literals.withColumn("place", F.explode(positions))
            .select(*_ALTERNATIVE_KEY, term)
            .distinct()
        )
        term_counts = lookup_join(
            query_terms,
            vocabulary.groupBy("term").agg(F.sum("lines").alias("lines")),
            ["term"],
        )
        terms = F.sort_array(F.collect_list(F.struct("lines", "term")))["term"]
        rarest_terms = (
            F.slice(terms, 1, self.grams_per_search) if self.grams_per_search else terms
        )
        return term_counts.groupBy(*_ALTERNATIVE_KEY).agg(rarest_terms.alias("terms"))


def _assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` column that fills segments in row order.

    Segment IDs are random, so runs need no coordination. An ID collision between two segments only produces extra
    false-positive candidates.
    """
    row_id = F.col("_serial")
    segment_id = F.xxhash64(F.lit(uuid.uuid4().hex), F.shiftright(row_id, SEGMENT_BITS))
    line_no = F.shiftleft(segment_id, SEGMENT_BITS) + row_id % SEGMENT_LINES
    return lines.withColumn("_serial", F.monotonically_increasing_id()).select(
        *lines.columns, line_no.alias("line_no")
    )


def _block() -> Column:
    """Return the block ID used to colocate 64 consecutive lines in storage."""
    return F.shiftright("line_no", _BLOCK_BITS)
