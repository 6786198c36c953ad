"""Build compressed trigram posting lists per segment and intersect them without exploding them into rows.

A segment is 4,096 consecutive line numbers. A posting list holds the lines in one segment that contain an n-gram,
delta-encoded as ``gaps``: each byte is the distance to the next matching line, and a zero byte skips 255 lines.
N-grams are stored as hex strings. Tasks use integer codes, parsed with a leading 1 so shorter n-grams cannot collide.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.operators.joins import union_by_name
from medialytics.operators.similarity import apply_to_tiles

GRAM_BYTES = 3
SEGMENT_BITS = 12
SEGMENT_LINES = 1 << SEGMENT_BITS

_MAX_GAP = 255
_TEXT_BYTES_PER_STEP = 1 << 20
_PAIRS_PER_STEP = 1 << 16
_TERMS_PER_TILE = 4_000_000
_POSTING_BYTES_PER_TILE = 64 << 20
_ROW_BYTES = 48
# Sentinel that terminates each term list. No n-gram has this code.
_END_MARKER = 0


def build_ngram_postings(lines: DataFrame) -> DataFrame:
    """Index ``line_no`` and binary ``data`` into posting lists: ``gram``, ``segment``, ``gaps`` and a ``lines`` count.

    N-grams are truncated at the end of a line, down to the empty n-gram that every line contains. There is no shuffle,
    so a segment whose lines are not processed in one contiguous run can have several posting lists per n-gram.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            line_numbers = batch["line_no"].to_numpy()
            texts = batch["data"]
            step_ids = (
                np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_PER_STEP
            )
            for run in _find_runs(line_numbers >> SEGMENT_BITS, step_ids):
                yield _build_segment_postings(line_numbers[run], texts[run])

    schema = "code bigint, segment bigint, gaps binary, lines bigint"
    postings = lines.select("line_no", "data").mapInArrow(index_batches, schema)
    return postings.select(
        F.substr(F.hex("code"), F.lit(2)).alias("gram"), "segment", "gaps", "lines"
    )


def find_lines_with_all_terms(ways: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each ``search_id`` and ``line_no`` where the line contains all ``terms`` of one of the search's clauses.

    ``ways`` has one row per AND clause, ideally with the rarest term first. ``postings`` has ``term``, ``segment`` and
    ``gaps``. Each tile matches a bounded chunk of clauses against a bounded subset of segments and emits only the
    matching lines. Both inputs are read twice.
    """

    def intersect_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        tile_clauses = tile.select(["search_id", "terms"]).drop_null()
        tile_postings = tile.select(["segment", "term", "gaps"]).drop_null()
        if len(tile_clauses) and len(tile_postings):
            yield from _intersect_postings(
                tile_clauses,
                tile_postings.sort_by(
                    [("segment", "ascending"), ("term", "ascending")]
                ),
            )

    def assign_tiles(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, F.pmod(F.hash(key), F.lit(bucket_counts[hash_axis]))
        )
        return bucketed.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_axis] - 1))),
        )

    term_count = ways.agg(F.sum(F.size("terms"))).first()[0] or 0
    posting_bytes = postings.agg(F.sum(F.length("gaps") + _ROW_BYTES)).first()[0] or 0
    parallelism = ways.sparkSession.sparkContext.defaultParallelism
    bucket_counts = {
        "chunk": 1 + term_count // _TERMS_PER_TILE,
        "share": max(2 * parallelism, 1 + posting_bytes // _POSTING_BYTES_PER_TILE),
    }
    ways = ways.select(
        "search_id",
        F.array_append(F.transform("terms", _encode_gram), _END_MARKER).alias("terms"),
    )
    postings = postings.select(
        "segment", _encode_gram(F.col("term")).alias("term"), "gaps"
    )
    tiles = union_by_name(
        [
            assign_tiles(ways, "search_id", "chunk", "share"),
            assign_tiles(postings, "segment", "share", "chunk"),
        ]
    )
    return apply_to_tiles(
        tiles, list(bucket_counts), intersect_tile, "search_id bigint, line_no bigint"
    ).distinct()


def _encode_gram(gram: Column) -> Column:
    return F.conv(F.concat(F.lit("1"), gram), 16, 10).cast("int")


def _find_runs(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run over which all of the equal-length columns are constant."""
    change_points = np.flatnonzero(np.diff(columns).any(axis=0)) + 1
    return [
        slice(*bounds)
        for bounds in pairwise([0, *change_points.tolist(), len(columns[0])])
    ]


def _flatten_binary(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the binary values and the length of each value."""
    data = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, np.uint8), pc.binary_length(values).to_numpy()


def _build_segment_postings(
    line_numbers: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    """Build delta-encoded posting lists for lines from a single segment."""
    data, lengths = _flatten_binary(texts)
    data = np.append(data, [0, 0])
    line_offsets = line_numbers % SEGMENT_LINES
    overrun_bytes = np.maximum(
        np.arange(lengths.sum()) + GRAM_BYTES - np.repeat(np.cumsum(lengths), lengths),
        0,
    )
    codes = (
        1 << 24 | data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) >> 8 * overrun_bytes
    keys = np.sort(
        np.append(
            codes << SEGMENT_BITS | np.repeat(line_offsets, lengths),
            1 << SEGMENT_BITS | line_offsets,
        )
    )
    keys = keys[np.diff(keys, prepend=0) != 0]
    codes = keys >> SEGMENT_BITS
    posting_lines = keys & SEGMENT_LINES - 1
    bounds = np.flatnonzero(np.diff(codes, prepend=_END_MARKER, append=_END_MARKER))
    posting_starts = bounds[:-1]
    skipped_lines = np.diff(posting_lines, prepend=0) - 1
    skipped_lines[posting_starts] = posting_lines[posting_starts]
    skip_bytes = skipped_lines // _MAX_GAP
    byte_ends = np.cumsum(skip_bytes + 1)
    packed = np.zeros(byte_ends[-1], np.uint8)
    packed[byte_ends - 1] = skipped_lines - skip_bytes * _MAX_GAP + 1
    byte_offsets = np.append(0, byte_ends)[bounds].astype(np.int32)
    gaps = pa.Array.from_buffers(
        pa.binary(),
        len(posting_starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed)],
    )
    segment = np.full(len(posting_starts), line_numbers[0] >> SEGMENT_BITS)
    return pa.record_batch(
        {
            "code": codes[posting_starts],
            "segment": segment,
            "gaps": gaps,
            "lines": np.diff(bounds),
        }
    )


def _decode_gaps(gaps: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode posting lists into parallel arrays of posting list index and line offset within the segment."""
    packed, lengths = _flatten_binary(gaps)
    cumulative_gaps = np.cumsum(np.where(packed, packed, _MAX_GAP), dtype=np.int64)
    base_offsets = np.append(0, cumulative_gaps)[np.cumsum(lengths) - lengths]
    posting_indices = np.repeat(np.arange(len(lengths)), lengths)[packed != 0]
    return (
        posting_indices,
        cumulative_gaps[packed != 0] - base_offsets[posting_indices] - 1,
    )


def _intersect_postings(ways: pa.Table, postings: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the matching (search, line) pairs in a tile. ``postings`` must be sorted by segment and term."""
    query_codes = pc.list_flatten(ways["terms"]).to_numpy()
    clause_lengths = pc.list_value_length(ways["terms"]).to_numpy()
    search_ids = ways["search_id"].to_numpy()
    clause_ends = np.cumsum(clause_lengths)
    segments = postings["segment"].to_numpy()
    posting_codes = postings["term"].to_numpy()
    vocabulary = np.union1d(query_codes, posting_codes)
    query_term_ids = np.searchsorted(vocabulary, query_codes)
    posting_term_ids = np.searchsorted(vocabulary, posting_codes)
    for run in _find_runs(segments):
        posting_indices, line_offsets = _decode_gaps(postings["gaps"][run])
        for end_positions, matched_offsets in _match_remaining_terms(
            query_term_ids,
            clause_ends - clause_lengths,
            np.bincount(
                posting_term_ids[run][posting_indices], minlength=len(vocabulary)
            ),
            line_offsets,
        ):
            line_numbers = segments[run.start] << SEGMENT_BITS | matched_offsets
            yield pa.record_batch(
                {
                    "search_id": search_ids[
                        np.searchsorted(clause_ends, end_positions)
                    ],
                    "line_no": line_numbers,
                }
            )


def _match_remaining_terms(
    query_term_ids: np.ndarray,
    clause_starts: np.ndarray,
    line_counts: np.ndarray,
    line_offsets: np.ndarray,
) -> Iterator[tuple]:
    """Filter the lines matching each clause's first term by its remaining terms.

    ``query_term_ids`` concatenates the term ids of all clauses. ``line_offsets`` is grouped by term id, with group sizes
    in ``line_counts``. Yields parallel arrays of clause end-marker positions and matching line offsets.
    """
    # One bitmap row per term present in the segment. Absent terms share the empty row 0.
    row_offsets = np.cumsum(line_counts > 0) * (line_counts > 0) << SEGMENT_BITS
    posting_ends = np.cumsum(line_counts)
    set_bits = np.repeat(row_offsets, line_counts) | line_offsets
    bitmap = np.zeros((row_offsets.max() + SEGMENT_LINES) // 8, np.uint8)
    np.bitwise_or.at(bitmap, set_bits >> 3, (1 << (set_bits & 7)).astype(np.uint8))
    clause_starts = clause_starts[line_counts[query_term_ids[clause_starts]] > 0]
    for run in _find_runs(
        np.cumsum(line_counts[query_term_ids[clause_starts]]) // _PAIRS_PER_STEP
    ):
        first_terms = query_term_ids[clause_starts[run]]
        candidate_counts = line_counts[first_terms]
        matches = []
        cursors = np.repeat(clause_starts[run] + 1, candidate_counts)
        candidates = line_offsets[
            np.repeat(
                posting_ends[first_terms] - np.cumsum(candidate_counts),
                candidate_counts,
            )
            + np.arange(len(cursors))
        ]
        while len(cursors):
            current_terms = query_term_ids[cursors]
            if (done := current_terms == _END_MARKER).any():
                matches.append((cursors[done], candidates[done]))
            probe_bits = row_offsets[current_terms] | candidates
            hit_indices = np.flatnonzero(
                bitmap[probe_bits >> 3] >> (probe_bits & 7) & 1 != 0
            )
            cursors = cursors[hit_indices] + 1
            candidates = candidates[hit_indices]
        if matches:
            yield tuple(map(np.concatenate, zip(*matches)))
