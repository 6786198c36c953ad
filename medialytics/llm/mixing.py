"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al. 1996).

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After any number of
slots, every source therefore deviates from its target share by less than one block.

When a source's target share reaches its total size, its weight is redistributed proportionally among the remaining
sources. Later releases and deadlines use the renormalised weights, so the bound holds until every block is scheduled.

The schedule can be computed starting from any slot. Each task therefore generates its own slot range, and each
document's block is derived from its rank.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, islice
from operator import sub

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.operators.joins import lookup_join
from medialytics.operators.ranking import number_rows
from medialytics.workspace import materialize

MAX_SOURCES = 1 << 14

_STRETCH_SLOTS = 1 << 17
_SCHEDULE_BATCH_SIZE = 1 << 13
_SCHEDULE_COLUMNS = ["source_no", "block", "release", "deadline", "slot", "position"]

Weights = Mapping[str | None, float]


def compute_temperature_weights(
    documents: DataFrame, exponent: float, length: Column | None = None
) -> Weights:
    """Weight each source by its size raised to ``exponent``: 1 gives proportional weights and 0 uniform weights.

    Size is the document count or, if ``length`` is given, the sum of lengths, with each document counting at least 1.
    """
    return {
        source: size**exponent
        for source, size in _source_sizes(documents, length).items()
    }


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_docs: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign stream positions by interleaving blocks of ``block_docs`` documents according to ``weights``.

    Each source is shuffled with ``seed`` and read ``epochs`` times. When a source is exhausted, the others continue
    at renormalised weights until all have been read. Returns one row per document and epoch, with:

    - ``doc_id``, ``source``, ``epoch`` and ``weight``, the source's share of the slots until any source is exhausted.
    - ``block``, its ``release`` and ``deadline``, and its assigned ``slot``. A source's last block may be partial.
    - ``position``, the contiguous index in the stream, and ``in_mix``, whether the document has a position.

    Null is treated as a regular source. Documents from a source without a positive weight get no slot, and
    weights for sources without documents are ignored. Rows are deduplicated on ``doc_id`` and ``source``. Other
    columns are ignored, and empty input produces empty output.
    """
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    shuffle_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    ranked = number_rows(
        documents.select("doc_id", "source").distinct(),
        ["source"],
        shuffle_order,
        "rank",
    )
    sizes = _source_sizes(ranked)
    active_sources = [source for source in sizes if weights.get(source)]
    shares = to_integer_weights([weights[source] for source in active_sources])
    schedule = MixSchedule(
        shares, [sizes[source] * epochs for source in active_sources], block_docs
    )

    spark = documents.sparkSession
    total_shares = sum(shares)
    proportions = {
        source: share / total_shares for source, share in zip(active_sources, shares)
    }
    proportions |= {source: 0.0 for source in sizes if source not in proportions}
    sources = spark.createDataFrame(
        [
            (source, source_no, sizes[source], weight)
            for source_no, (source, weight) in enumerate(proportions.items())
        ],
        "source string, source_no long, size long, weight double",
    )
    blocks = (
        lookup_join(ranked, F.broadcast(sources), ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("rank", F.expr("epoch * size + rank - 1"))
        .withColumn("block", F.expr(f"rank div {block_docs}"))
    )
    # Force a sort-merge join: the planner estimates the schedule's size from its few input rows and would broadcast it.
    schedule_df = _expand_schedule(spark, schedule).hint("merge")
    in_mix = F.col("slot").isNotNull()
    return lookup_join(blocks, schedule_df, ["source_no", "block"]).select(
        "doc_id",
        "source",
        "epoch",
        "weight",
        F.when(in_mix, F.col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (F.col("position") + F.col("rank") % block_docs).alias("position"),
        in_mix.alias("in_mix"),
    )


def sort_by_mix_order(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` included in ``mix`` (from :func:`mix_sources`), sorted by stream position."""
    key = F.struct("doc_id", "source").alias("key")
    joined = documents.select(key, F.struct("*").alias("row")).join(
        mix.filter("in_mix").select(key, "position"), "key"
    )
    return joined.orderBy("position").select("row.*")


def get_stream_positions(documents: DataFrame) -> DataFrame:
    """Return each row's ``source`` and zero-based ``position`` in a table that was written in order.

    The table is typically the saved output of :func:`sort_by_mix_order`. Spark does not guarantee the order in which
    files are read, so the order is recovered from the file names.
    """
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    sort_key = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    numbered = number_rows(
        materialize(documents.select("source", sort_key.alias("place"))),
        [],
        ["place"],
        "number",
    )
    return materialize(
        numbered.select("source", (F.col("number") - 1).alias("position"))
    )


def interleave_by_source(items: DataFrame, stream: DataFrame) -> DataFrame:
    """Assign the n-th item of each ``source``, by ``turn``, the ``position`` of that source's n-th row in ``stream``.

    Sorting by that position mixes items, such as packed sequences, as evenly as the stream. A source with more items
    than stream rows wraps around and continues at the same rate, as if its part of the stream were repeated.
    """
    source_stats = stream.groupBy("source").agg(
        F.count("*").alias("_rows"), (F.max("position") + 1).alias("_end")
    )
    wrapped = lookup_join(items, source_stats, ["source"]).withColumn(
        "_rank", F.expr("(turn - 1) % _rows + 1")
    )
    joined = lookup_join(
        wrapped,
        number_rows(stream, ["source"], ["position"], "_rank"),
        ["source", "_rank"],
    )
    return joined.select(
        *items.columns,
        F.expr("(turn - 1) div _rows * _end + position").alias("position"),
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to integers, preserving their exact decimal ratios (0.3 is treated as 3/10)."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


class MixSchedule:
    """Block schedule for sources with document counts ``sizes`` and integer weights ``shares``."""

    def __init__(self, shares: Sequence[int], sizes: Sequence[int], block_docs: int):
        self._shares = shares
        self._sizes = sizes
        self._block_docs = block_docs
        self._blocks = [-(-size // block_docs) for size in sizes]
        # Sort sources by exhaustion time. Each phase stores the exhausted sources' blocks and the remaining shares.
        self._ends = sorted(zip(self._blocks, shares), key=lambda end: Fraction(*end))
        exhausted_blocks = accumulate((blocks for blocks, _ in self._ends), initial=0)
        remaining_shares = accumulate(
            (share for _, share in self._ends), sub, initial=sum(shares)
        )
        self._phases = list(zip(exhausted_blocks, remaining_shares))[:-1]
        self.slots = sum(self._blocks)
        self.longest_wait = max(
            (self._window(source, 0)[1] for source in range(len(shares))), default=0
        )

    def turns(self, start: int, stop: int) -> Iterator[tuple[int, ...]]:
        """Yield the source, block, release, deadline, slot and first position for each slot in ``[start, stop)``.

        Deadline ties are broken by the lowest source index.
        """
        first_slot, scheduled = self._lead_in(start)
        position = sum(
            min(count * self._block_docs, size)
            for count, size in zip(scheduled, self._sizes)
        )
        unfinished = (
            source
            for source, count in enumerate(scheduled)
            if count < self._blocks[source]
        )
        pending = sorted(
            (*self._window(source, scheduled[source]), source) for source in unfinished
        )
        released = []
        for slot in range(first_slot, min(stop, self.slots)):
            while pending and pending[0][0] <= slot:
                release, deadline, source = heapq.heappop(pending)
                heapq.heappush(released, (deadline, source, release))
            deadline, source, release = heapq.heappop(released)
            if slot >= start:
                yield source, scheduled[source], release, deadline, slot, position
            position += min(
                self._block_docs,
                self._sizes[source] - scheduled[source] * self._block_docs,
            )
            scheduled[source] += 1
            if scheduled[source] < self._blocks[source]:
                heapq.heappush(
                    pending, (*self._window(source, scheduled[source]), source)
                )

    def _lead_in(self, start: int) -> tuple[int, list[int]]:
        """Return a warm-up slot and per-source block counts from which the replayed schedule is exact by ``start``.

        Blocks due after ``start`` only get the slots that other blocks leave free. Until the first of them is
        released, only the number of scheduled blocks matters, not which ones they were.
        """
        partial_blocks = [
            (source, int(count))
            for source, count in enumerate(self._owed(start))
            if count % 1
        ]
        first_slot = min(
            (self._window(source, block)[0] for source, block in partial_blocks),
            default=start,
        )
        quotas = self._owed(first_slot)
        scheduled = list(map(int, quotas))
        for source in [source for source, count in enumerate(quotas) if count % 1][
            : first_slot - sum(scheduled)
        ]:
            scheduled[source] += 1
        return first_slot, scheduled

    def _owed(self, slots: int) -> list[Fraction | int]:
        """Return each source's exact quota of the first ``slots`` slots."""
        per_share = max(
            (
                Fraction(slots - exhausted, remaining)
                for exhausted, remaining in self._phases
            ),
            default=0,
        )
        return [
            min(blocks, share * per_share)
            for blocks, share in zip(self._blocks, self._shares)
        ]

    def _window(self, source: int, block: int) -> tuple[int, int]:
        """Return the release slot and deadline of a block."""
        share = self._shares[source]
        return self._scaled_time(block, share) // share, -(
            -self._scaled_time(block + 1, share) // share
        )

    def _scaled_time(self, count: int, share: int) -> int:
        """Return ``share`` times the slot count at which a source with that share has a quota of ``count`` blocks."""
        exhausted, remaining = self._phases[
            bisect_left(self._ends, 0, key=lambda end: end[0] * share - count * end[1])
        ]
        return exhausted * share + count * remaining


def _expand_schedule(spark: SparkSession, timetable: MixSchedule) -> DataFrame:
    """Generate one row per slot. Each task's range is no shorter than its warm-up, which at most doubles the work."""
    slots_per_task = max(_STRETCH_SLOTS, timetable.longest_wait)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            assignments = timetable.turns(start, start + slots_per_task)
            while rows := list(islice(assignments, _SCHEDULE_BATCH_SIZE)):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    _SCHEDULE_COLUMNS,
                )

    starts = spark.range(
        0,
        timetable.slots,
        slots_per_task,
        max(1, -(-timetable.slots // slots_per_task)),
    )
    return starts.mapInArrow(
        generate_slots, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )


def _source_sizes(
    documents: DataFrame, length: Column | None = None
) -> dict[str | None, int]:
    size = F.count("*") if length is None else F.sum(F.greatest(length, F.lit(1)))
    sizes = dict(
        documents.groupBy("source").agg(size).orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources cannot be weighted one by one; group them first"
        )
    return sizes
