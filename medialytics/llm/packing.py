"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is a single piece unless it exceeds the sequence length. The histogram of piece lengths, which stays
small regardless of corpus size, is solved as a cutting-stock problem. Each piece is then assigned to a sequence by
its rank among pieces of the same length, so each task only processes its own partition. Additional pieces are split
only to fill the gaps left by the packing patterns.
"""

import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.llm.cutting_stock import Pattern, plan_bins
from medialytics.llm.gap_filling import BIN_KEY, fill_gaps
from medialytics.llm.identity import unpack_row_columns, prefilter_by_keys
from medialytics.llm.mixing import interleave_by_source
from medialytics.llm.tokens import ID_TYPE
from medialytics.operators.joins import lookup_join
from medialytics.operators.ranking import number_rows
from medialytics.workspace import materialize, materialize_with_metrics, get_task_count

_PLACEMENT_COLUMNS = (
    "size",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
)
# Gaps smaller than this fraction of a sequence do not justify a split. This also bounds the padding.
_MIN_GAP_FRACTION = 1 / 128


def split_into_pieces(
    tokenized: DataFrame, capacity: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Split the binary ``ids`` of each ``doc_id`` into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``ids`` and the ``passthrough_cols``.
    Null or empty ids produce no rows.
    """
    with_counts = tokenized.withColumn(
        "doc_tokens", F.expr(f"length(ids) div {ID_TYPE.itemsize}")
    )
    starts = F.when(
        F.col("doc_tokens") > 0,
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity)),
    )
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    ids = _slice(F.col("ids"), F.col("start"), length)
    return with_counts.withColumn("start", F.explode(starts)).select(
        *(
            "doc_id",
            "start",
            length.alias("length"),
            F.crc32(ids).alias("ids_crc32"),
            "doc_tokens",
            ids.alias("ids"),
        ),
        *passthrough_cols,
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    size_classes: int = 512,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and contiguous, to pieces of at most ``capacity`` tokens.

    Requires ``doc_id``, ``start`` and ``length``. For planning, lengths are rounded up to one of ``size_classes``
    sizes. A piece split to fill gaps produces one row per part, with its own ``start``, ``length``, ``ids``
    and ``ids_crc32`` (null if there are no ids). Total padding is less than 1% plus one sequence.

    Sequences are numbered in shuffled order. If ``stream`` is given (see :func:`interleave_by_source`), each sequence
    contains a single ``source``, sources are interleaved as in the stream, and the padding bound applies per source.

    Every row is packed, including duplicates and rows with a null id; a null length is treated as zero. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input produces empty output.
    """
    source = F.lit("").alias("source") if stream is None else "source"
    rows = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key"), source
    )
    keyed_rows, metrics = materialize_with_metrics(
        rows, too_long=F.count_if(F.col("row.length") > capacity)
    )
    if metrics["too_long"]:
        raise ValueError(
            f"{metrics['too_long']} pieces are longer than {capacity} tokens; cut them first"
        )
    binned = materialize(
        _pack_by_patterns(keyed_rows, capacity, min(size_classes, capacity))
    )
    parts = materialize(
        fill_gaps(binned, capacity, math.ceil(capacity * _MIN_GAP_FRACTION))
    )

    length = F.least("span", "piece.length")
    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy("at")) - length
    )
    placements = lookup_join(
        parts,
        _assign_sequence_ids(parts.filter(F.col("at") == 0).select(*BIN_KEY), stream),
        BIN_KEY,
    ).select(
        "piece.key",
        "piece",
        "sequence_id",
        "skip",
        length.alias("length"),
        offset.alias("offset"),
    )
    placements = materialize(placements)
    is_split = F.col("length") < F.col("piece.length")
    placement_cols = {name: F.col(name) for name in ("sequence_id", "offset")}
    split_cols = {
        "start": F.col("row.start") + F.col("skip"),
        "length": F.col("length"),
    }
    ids = F.col("row.ids") if "ids" in pieces.columns else F.lit(None).cast("binary")
    ids = _slice(ids, F.col("skip"), F.col("length"))
    split_cols |= {
        name: value
        for name, value in (("ids", ids), ("ids_crc32", F.crc32(ids)))
        if name in pieces.columns
    }
    # Join unsplit pieces separately so that their ids are not read or shuffled unless the caller selects them.
    unsplit_df = keyed_rows.join(placements.filter(~is_split), "key").select(
        unpack_row_columns(pieces, **placement_cols)
    )
    split_df = prefilter_by_keys(keyed_rows, placements.filter(is_split)).join(
        placements.filter(is_split), "key"
    )
    return unsplit_df.union(
        split_df.select(unpack_row_columns(pieces, **split_cols, **placement_cols))
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return each ``sequence_id`` with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _slice(ids: Column, start: Column, length: Column) -> Column:
    return F.substring(
        ids,
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )


def _pack_by_patterns(
    keyed_rows: DataFrame, capacity: int, size_classes: int
) -> DataFrame:
    """Assign each unsplit piece a ``bin``, as input for :func:`fill_gaps`. One task solves each source's histogram."""

    def plan_placements(histogram: pa.Table) -> pa.Table:
        placements = _build_placements(
            plan_bins(
                dict(
                    zip(histogram["size"].to_pylist(), histogram["count"].to_pylist())
                ),
                size_classes,
            )
        )
        return placements.append_column(
            "source", pa.repeat(histogram["source"][0], len(placements))
        )

    piece = F.struct("key", F.coalesce("row.length", F.lit(0)).alias("length"))
    # Treat an empty piece as one token so that it is still assigned to a bin.
    span = F.greatest("row.length", F.lit(1))
    size_cols = {
        "piece": piece,
        "span": span,
        "size": F.ceil(span * size_classes / capacity),
    }
    piece_sizes = keyed_rows.withColumns(size_cols).select(
        "source", "row.doc_id", "row.start", *size_cols
    )
    histograms = (
        piece_sizes.groupBy("source", "size")
        .count()
        .repartition(get_task_count(keyed_rows.sparkSession), "source")
    )
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    placements = materialize(
        histograms.groupBy("source").applyInArrow(
            plan_placements, f"{schema}, source string"
        )
    )
    ranked = number_rows(
        piece_sizes, ["source", "size"], ["doc_id", "start", "piece"], "rank"
    )
    bin_id = F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
        "bin"
    )
    return (
        lookup_join(ranked, placements, ["source", "size"], "inner")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "source",
            bin_id,
            "piece",
            "span",
            F.struct("doc_id", "start", "piece.key").alias("order"),
        )
    )


def _assign_sequence_ids(bins: DataFrame, stream: DataFrame | None) -> DataFrame:
    """Assign each bin a ``sequence_id`` in shuffled order, since bins of one pattern have similar piece lengths."""
    ranked = number_rows(bins, ["source"], [F.xxhash64(*BIN_KEY), "bin"], "turn")
    if stream is not None:
        ranked = number_rows(
            interleave_by_source(ranked, stream).drop("turn"),
            [],
            ["position", "source"],
            "turn",
        )
    return ranked.select(*BIN_KEY, (F.col("turn") - 1).alias("sequence_id"))


def _build_placements(bins: Counter[Pattern]) -> pa.Table:
    """Map rank ranges of each size class to sequences, with one row per pattern and size."""
    rows, assigned, next_sequence = [], Counter(), 0
    for pattern, count in sorted(bins.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    assigned[size] + 1,
                    assigned[size] + count * per_sequence,
                    per_sequence,
                    next_sequence,
                )
            )
            assigned[size] += count * per_sequence
        next_sequence += count
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(_PLACEMENT_COLUMNS)
        }
    )
