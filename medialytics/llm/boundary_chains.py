"""Find WARC record boundaries in parallel, using multiple tasks per file.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as a nested
archive. It therefore only emits candidates, each with the offset at which its successor would begin.
The real records are those on the chain from offset 0, and are found by pointer jumping (Wyllie 1979):

1. Within each split, double the pointers until every candidate points to where its chain exits the split.
2. Across splits, double those few pointers with joins to find where the record chain enters each split.
3. Within each split, mark the records reachable from that entry point.
"""

from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.llm import warc_format
from medialytics.llm.arrays import to_list_array, find
from medialytics.sources.file_tree import open_file
from medialytics.workspace import materialize, materialize_with_metrics, get_task_count

SPLIT_BYTES = 16 << 20

_CHUNK_BYTES = 8 << 10
_SPLIT_SCHEMA = "path string, size_bytes long, start long"
_SPAN_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)


def find_candidate_links(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Scan ``files`` (``path``, ``size_bytes``) for candidate records and return one row per split.

    Each row has the split's ``start``, the ``offsets`` of candidates that fit within the file, their ``successors``,
    and their ``exits``: the first offset on each chain that is not a candidate in this split.
    A ``.gz`` file is scanned for gzip members.
    """

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            offsets, successors = _scan(**split.to_pylist()[0], length=split_bytes)
            *_, tails = _iter_jump_tables(offsets, successors)
            for name, values in (
                ("offsets", offsets),
                ("successors", successors),
                ("exits", successors[tails]),
            ):
                split = split.append_column(
                    name, to_list_array(values, [0, len(values)])
                )
            yield split

    starts = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = files.filter(F.col("size_bytes") > 0).select("path", "size_bytes", starts)
    repartitioned = splits.repartition(get_task_count(files.sparkSession))
    return repartitioned.mapInArrow(
        scan_splits,
        f"{_SPLIT_SCHEMA}, offsets array<long>, successors array<long>, exits array<long>",
    )


def find_record_spans(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return ``path``, ``offset`` and ``length`` of every real record. A split's records stay contiguous and ordered.

    If a corrupt file's chain ends early, an extra row with a null length marks where it breaks.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            offsets, successors = (
                np.array(split[name], np.int64) for name in ("offsets", "successors")
            )
            is_record = reachable(offsets, successors, split["entry"])
            starts = offsets[is_record].tolist()
            lengths = (successors - offsets)[is_record].tolist()
            end = int(successors[is_record].max(initial=split["entry"]))
            if end < min(split["start"] + split_bytes, split["size_bytes"]):
                starts, lengths = [*starts, end], [*lengths, None]
            yield pa.record_batch(
                [[split["path"]] * len(starts), starts, lengths], schema=_SPAN_SCHEMA
            )

    links, metrics = materialize_with_metrics(
        find_candidate_links(files, split_bytes), last_start=F.max("start")
    )
    reached = _find_reachable_entry_points(
        links, steps=(metrics["last_start"] or 0) // split_bytes
    )
    split_start = (F.col("offset") - F.col("offset") % split_bytes).alias("start")
    entry_points = reached.groupBy("path", split_start).agg(
        F.min("offset").alias("entry")
    )
    repartitioned = (
        links.drop("exits")
        .join(entry_points, ["path", "start"])
        .repartition(get_task_count(files.sparkSession))
    )
    return repartitioned.mapInArrow(
        extract_spans, "path string, offset long, length long"
    )


def reachable(offsets: np.ndarray, successors: np.ndarray, entry: int) -> np.ndarray:
    """Return a mask of the sorted ``offsets`` that are reachable from ``entry``."""
    reached = offsets == entry
    for jump_table in _iter_jump_tables(offsets, successors):
        reached[jump_table[reached]] = True
    return reached


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate to the one 1, 2, 4... hops ahead, until all point to their chain's tail."""
    has_successor, successor_indices = find(offsets, successors)
    jump_table = np.arange(len(offsets))
    jump_table[has_successor] = successor_indices
    yield jump_table
    while not np.array_equal(doubled := jump_table[jump_table], jump_table):
        yield (jump_table := doubled)


def _find_reachable_entry_points(links: DataFrame, steps: int) -> DataFrame:
    """Return ``path`` and ``offset`` of the entry points on each file's record chain.

    A chain changes split at most ``steps`` times, and can only enter one at the start of the file or at an exit of an
    earlier split. There is about one such entry point per split, and other candidates are excluded from the iterative
    joins. Each iteration doubles the jump distance and the length of the chain reached.
    """
    join_key = ["path", "offset"]
    starts = links.filter(F.col("start") == 0).select(
        "path", F.col("start").alias("offset")
    )
    entry_points = links.select(
        "path", F.explode(F.array_distinct("exits")).alias("offset")
    ).union(starts)
    candidates = links.select("path", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        *join_key, "target"
    )
    jumps = candidates.join(entry_points, join_key, "left_semi")
    reached = starts
    for _ in range(steps.bit_length()):
        jumps = materialize(jumps)
        reached = materialize(
            reached.union(
                jumps.join(reached, join_key, "left_semi").select("path", "target")
            ).distinct()
        )
        jumps = (
            jumps.toDF(*join_key, "via")
            .join(jumps.toDF("path", "via", "target"), ["path", "via"])
            .drop("via")
        )
    return reached


def _scan(path: str, size_bytes: int, start: int, length: int) -> np.ndarray:
    """Return the offsets of the candidates that start in one split, and the offsets of their successors."""
    compressed = path.endswith(".gz")
    magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
    get_record_length = (
        warc_format.member_length if compressed else warc_format.plain_length
    )
    with open_file(path) as file:
        file.seek(start)
        buffer, position, links = (
            file.read(min(length + len(magic) - 1, size_bytes - start)),
            -1,
            [],
        )
        while (position := buffer.find(magic, position + 1)) >= 0:
            with suppress(ValueError):
                successor = (
                    start
                    + position
                    + get_record_length(_read_chunks(file, buffer, start, position))
                )
                if successor <= size_bytes:
                    links.append((start + position, successor))
    return np.array(links, np.int64).reshape(-1, 2).T


def _read_chunks(
    file: BinaryIO, buffer: bytes, start: int, position: int
) -> Iterator[bytes]:
    """Yield chunks from ``position`` in a split to the end of the file, using ``buffer`` first to avoid rereading."""
    while position + _CHUNK_BYTES <= len(buffer):
        yield buffer[position : (position := position + _CHUNK_BYTES)]
    file.seek(start + position)
    while chunk := file.read(_CHUNK_BYTES):
        yield chunk
