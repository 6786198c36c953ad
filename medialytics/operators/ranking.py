"""Skew-resistant top-k and row numbering that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.operators.joins import lookup_join
from medialytics.workspace import materialize

Order = Sequence[Column | str]


def top(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. The limit is applied before the global window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_key(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based rank in ``place``.

    For small ``k``, Spark also applies the window group limit before the shuffle, so a hot key sends at most
    ``k`` rows from each input partition. Larger limits fall back to range-partitioned row numbering.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = number_rows(df, keys, order, "place").filter(F.col("place") <= k)
        return top_rows.withColumn("place", F.col("place").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_per_key(df, keys, order, 1).drop("place")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. Range partitioning spreads a hot key across multiple tasks."""
    sorted_rows = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return number_presorted_rows(sorted_rows, keys, F.spark_partition_id(), output_col)


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], slice_order: Column, output_col: str
) -> DataFrame:
    """Number rows that are already sorted within slices. Each slice must be contained in one partition.

    Rows are numbered locally within each slice. A window over the slice sizes, one row per key and slice,
    supplies the offsets. The slices are materialized first, so task retries cannot change the row numbers.
    """
    sliced = materialize(
        df.withColumns(
            {"_slice": slice_order, "_serial": F.monotonically_increasing_id()}
        )
    )
    slice_sizes = sliced.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = slice_sizes.select(
        *keys, "_slice", (cumulative_count - F.col("_last")).alias("_offset")
    )
    with_offsets = lookup_join(sliced, offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(output_col)
    )
