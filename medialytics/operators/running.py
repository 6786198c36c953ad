"""Skew-resistant running aggregates, and the trailing counts and as-of joins built on them.

A window partitioned only by key sorts all of that key's rows in one task. To avoid this, rows are first
range-partitioned into equal-sized slices, regardless of key or time skew. Each slice is then seeded with
the aggregate of the preceding slices, so the only window that spans a whole key has one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.functions.times import add_duration
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.ranking import Order, number_rows
from medialytics.workspace import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running ``F.sum``, ``F.max`` or ``F.min`` per key.

    Ties in ``order_by`` are broken arbitrarily, so large groups of tied rows can also be split across partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by, F.xxhash64(*df.columns))
    # Range boundaries are sampled. Materialize so that both consumers below see the same slices.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_slices)
                for name, agg_fn in aggregations.items()
            }
        )
        .dropna(how="all", subset=list(aggregations))
        .withColumn("_opening", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated = union_by_name([sliced, seed_rows]).withColumns(
        {
            name: agg_fn(name).over(running_window)
            for name, agg_fn in aggregations.items()
        }
    )
    return aggregated.filter(F.col("_opening").isNull()).select(*df.columns)


def with_trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the count of rows with the same key in ``[time - lookback, time]`` for each row.

    Each row emits +1 at its timestamp and -1 just after ``lookback`` elapses, then reads the running sum after
    all deltas at its timestamp are applied. The cost is independent of the number of rows in the window.
    """
    event_time = F.col(time_col)
    expiry = add_duration(time_col, lookback + timedelta(microseconds=1))
    deltas = [
        F.struct(ts.alias("_at"), F.lit(delta).alias(output_col))
        for ts, delta in ((event_time, 1), (expiry, -1), (event_time, 0))
    ]
    events = df.select("*", F.inline(F.array(*deltas))).withColumn(
        "_reads", F.col(output_col) == 0
    )
    return (
        with_running_aggregates(events, keys, ["_at", "_reads"], {output_col: F.sum})
        .filter("_reads")
        .drop("_at", "_reads")
    )


def with_trailing_count_as_of_arrival(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Like :func:`with_trailing_count`, but count only rows that arrived no later than the current row.

    Rows in ``df`` must be distinct, and ``history`` must have arrived before all of them. As in a Fenwick tree, a
    key's first ``n`` arrivals decompose into one aligned block per set bit of ``n``. Each row contributes to the
    blocks containing it and sums the trailing counts of the blocks covering its prefix, so out-of-order data costs
    a logarithmic number of copies per row rather than an all-pairs join.
    """
    arrival_ranks = number_rows(
        df.select(*keys, arrival_col).distinct(), keys, [arrival_col], "_turn"
    )
    bit_lengths = arrival_ranks.groupBy(*keys).agg(
        F.length(F.bin(F.max("_turn"))).alias("_digits")
    )
    # Level -1 is a single block containing all history rows.
    level = F.explode(F.sequence(F.lit(-1), F.col("_digits") - 1))
    rows_by_level = lookup_join(
        df, lookup_join(arrival_ranks, bit_lengths, keys), [*keys, arrival_col]
    ).withColumn("_level", level)
    update_block = F.expr("if(_level < 0, NULL, shiftright(_turn - 1, _level))")
    query_block = F.expr("if(_level < 0, 0, shiftright(_turn, _level) - 1)")

    def explode_deltas(*blocks: Column) -> Column:
        event_time = F.col(time_col)
        expiry = add_duration(time_col, lookback + timedelta(microseconds=1))
        deltas = [
            F.struct(
                block.alias("_block"), ts.alias("_at"), F.lit(delta).alias(output_col)
            )
            for block, ts, delta in zip(
                blocks, (event_time, expiry, event_time), (1, -1, 0)
            )
        ]
        return F.inline(F.array(*deltas))

    history_events = history.select(
        *keys, F.lit(-1).alias("_level"), explode_deltas(F.lit(0), F.lit(0))
    )
    # Odd blocks are never read, since the level above covers them.
    events = union_by_name(
        [
            rows_by_level.select(
                *df.columns,
                "_level",
                explode_deltas(update_block, update_block, query_block)
            ),
            history_events,
        ]
    )
    events = materialize(
        events.filter(F.col("_block") % 2 == 0).withColumn(
            "_reads", F.col(output_col) == 0
        )
    )
    block_counts = with_running_aggregates(
        events, [*keys, "_level", "_block"], ["_at", "_reads"], {output_col: F.sum}
    )
    return (
        block_counts.filter("_reads")
        .groupBy(*df.columns)
        .agg(F.sum(output_col).alias(output_col))
    )


def as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its timestamp.

    The ``output_col`` struct holds the matched row's timestamp and other non-key columns, or null if there
    is no match. Timestamp ties are broken by taking the greatest struct.
    """
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    right_structs = right.select(
        *keys,
        time_col,
        F.struct(time_col, *value_cols).alias(output_col),
        F.lit(False).alias("_reads")
    )
    timeline = union_by_name([left.withColumn("_reads", F.lit(True)), right_structs])
    return (
        with_running_aggregates(
            timeline, keys, [time_col, "_reads"], {output_col: F.max}
        )
        .filter("_reads")
        .drop("_reads")
    )
