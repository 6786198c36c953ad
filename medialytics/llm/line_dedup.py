"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Only built-in Spark functions are used, so no Python runs on the executors. Windows are shuffled as 128-bit
hashes, and texts are shuffled at most once, to join them with the line positions to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.llm.identity import document_key, to_keyed_rows, unpack_row_columns
from medialytics.operators.joins import lookup_join

_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove lines covered by a repeat occurrence of ``window_size`` consecutive lines, keeping every row.

    Lines are split on line feeds and compared exactly. The first occurrence is the one with the lowest
    ``doc_id`` and then the lowest position, so repeats within a single text are also removed. The result
    has all columns of ``documents`` plus the following, which replace any columns of the same name:

    - ``removed_spans``: the merged, zero-based ranges of removed lines, from ``start`` to ``stop`` (exclusive).
    - ``removed_lines``: the number of lines removed.

    Null texts, texts shorter than one window, and entirely blank windows are left unchanged. A text with all its
    lines removed becomes empty. Rows with the same id and text count as one document, but each gets an output
    row. Null ids sort last.
    """
    joined = to_keyed_rows(documents).join(
        _find_duplicate_windows(documents, window_size), "key", "left"
    )
    spans = _merge_spans(
        F.coalesce("starts", F.array().cast("array<int>")), window_size
    )
    with_spans = joined.select(
        "row",
        spans.alias("spans"),
        F.when(F.isnotnull("starts"), _lines("row.text")).alias("lines"),
    )
    removed_count = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span["stop"] - span["start"]
    )
    text = F.when(F.isnull("lines"), F.col("row.text")).otherwise(
        _remove_spans(F.col("lines"), "spans")
    )
    return with_spans.select(
        unpack_row_columns(
            documents,
            text=text,
            removed_spans=F.col("spans"),
            removed_lines=removed_count,
        )
    )


def _lines(text_column: str) -> Column:
    return F.split(text_column, "\n")


def _hash_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the document ``key``, ``start`` position and hash of each window that is not entirely blank."""
    line_hashes = F.transform(
        _lines("text"),
        lambda line: F.struct(
            F.xxhash64(line).alias("high"),
            F.xxhash64(F.lit(1), line).alias("low"),
            line.rlike(r"\S").alias("filled"),
        ),
    )
    num_windows = F.greatest(F.size("lines") - (window_size - 1), F.lit(0))
    line_fields = [f"line_{offset}" for offset in range(window_size)]
    windows = F.arrays_zip(
        *(
            F.slice("lines", offset + 1, num_windows).alias(name)
            for offset, name in enumerate(line_fields)
        )
    )
    return (
        documents.select(document_key(), line_hashes.alias("lines"))
        .select("key", F.posexplode(windows).alias("start", "window"))
        .filter(
            F.array_contains(
                F.array(*(f"window.{name}.filled" for name in line_fields)), True
            )
        )
        .select(
            "key",
            "start",
            *(
                F.xxhash64(*(f"window.{name}.{h}" for name in line_fields)).alias(h)
                for h in _HASH_COLUMNS
            ),
        )
    )


def _find_duplicate_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the sorted ``starts`` of previously seen windows, for each document ``key`` that has any."""
    windows = _hash_windows(documents, window_size)
    occurrence = F.struct("key", "start")
    first_occurrences = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(occurrence).alias("first"), F.count("*").alias("occurrences")
    )
    repeated = lookup_join(
        windows,
        first_occurrences.filter(F.col("occurrences") > 1),
        _HASH_COLUMNS,
        "inner",
    )
    duplicates = repeated.filter(occurrence > F.col("first"))
    return duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def _merge_spans(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into spans."""
    first_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(starts, i - 1) + window_size)
    )
    last_starts = F.filter(
        starts,
        lambda start, i: (i == F.size(starts) - 1)
        | (F.get(starts, i + 1) > start + window_size),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("stop")
        ),
    )


def _remove_spans(lines: Column, spans_column: str) -> Column:
    """Rebuild the text from the lines outside the spans."""
    retained_slices = F.zip_with(
        F.array_prepend(F.col(f"{spans_column}.stop"), 0),
        F.array_append(F.col(f"{spans_column}.start"), F.size(lines)),
        lambda start, stop: F.slice(lines, start + 1, stop - start),
    )
    return F.array_join(F.flatten(retained_slices), "\n")
