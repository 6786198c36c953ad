"""Fill the unused capacity left after bin packing whole pieces.

Some lengths cannot be packed tightly: two pieces larger than half a bin never fit together. The least-full bins are
therefore dropped and their pieces concatenated as filler. The gaps in the remaining bins are concatenated too, and a
range join assigns each gap the filler it overlaps. Both sets of offsets are running sums, so each task sees only a slice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.operators.joins import lookup_join
from medialytics.operators.running import with_running_aggregates
from medialytics.workspace import materialize

BIN_KEY = ["source", "bin"]


def fill_gaps(binned_pieces: DataFrame, capacity: int, min_gap: int) -> DataFrame:
    """Repack each source into as few bins as possible by splitting pieces to fill gaps of at least ``min_gap``.

    ``binned_pieces`` is a materialized DataFrame of ``source``, ``bin``, ``piece``, ``span`` and ``order`` within the bin.
    Returns one row per piece segment, with its bin, its offset in the bin (``at``), its length (``span``) and its
    offset in the original piece (``skip``).
    """
    used = F.col("used")
    free_space = capacity - F.col("used")
    bins = binned_pieces.groupBy(*BIN_KEY).agg(F.sum("span").alias("used"))
    bins = bins.withColumn(
        "gap", F.when(free_space >= min_gap, free_space).otherwise(0)
    )
    sum_columns = {"used_through": used, "gap_end": F.col("gap")}
    running_totals = with_running_aggregates(
        bins.withColumns(sum_columns),
        ["source"],
        [used.desc(), "bin"],
        dict.fromkeys(sum_columns, F.sum),
    )
    flagged_bins = materialize(
        lookup_join(
            running_totals,
            binned_pieces.groupBy("source").agg(F.sum("span").alias("total")),
            ["source"],
        )
        .withColumn("behind", F.col("total") - F.col("used_through"))
        .withColumn("kept", F.col("gap_end") - F.col("gap") < F.col("behind") + used)
    )

    bin_offset = F.sum("span").over(
        Window.partitionBy(*BIN_KEY).orderBy("order")
    ) - F.col("span")
    pieces = materialize(
        lookup_join(
            binned_pieces, flagged_bins.select(*BIN_KEY, "kept", "behind"), BIN_KEY
        ).withColumn("at", bin_offset)
    )
    unsplit_pieces = pieces.filter("kept").select(
        "piece", *BIN_KEY, "at", "span", F.lit(0).alias("skip")
    )
    filler = _bucket_intervals(
        pieces.filter(~F.col("kept")),
        F.col("behind") + F.col("at"),
        "span",
        capacity,
        "filler",
    )
    gaps = _bucket_intervals(
        flagged_bins.filter("kept AND gap > 0"),
        F.col("gap_end") - F.col("gap"),
        "gap",
        capacity,
        "hole",
    )
    start = F.greatest("filler.first", "hole.first")
    end = F.least("filler.end", "hole.end")
    overlaps = lookup_join(filler, gaps, ["source", "cell"], "inner").filter(
        (start < end) & (start >= F.col("cell") * capacity)
    )
    segment_columns = {
        "at": F.expr("hole.used - hole.first") + start,
        "span": end - start,
        "skip": start - F.col("filler.first"),
    }
    return unsplit_pieces.unionByName(
        overlaps.withColumns(segment_columns).select(
            "filler.piece", "source", "hole.bin", *segment_columns
        )
    )


def _bucket_intervals(
    df: DataFrame, start: Column, length_column: str, capacity: int, struct_name: str
) -> DataFrame:
    """Emit each row and its interval as a struct, once per ``capacity``-wide bucket it overlaps (one or two)."""
    intervals = df.withColumn("first", start).withColumn(
        "end", F.col("first") + F.col(length_column)
    )
    buckets = F.expr(f"sequence(first div {capacity}, (end - 1) div {capacity})")
    return intervals.select(
        "source", F.explode(buckets).alias("cell"), F.struct("*").alias(struct_name)
    )
