"""Per-user viewing profiles, aggregated by UTC month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.times import utc_date, utc_hour
from medialytics.operators.joins import lookup_join

PROFILE_KEY = ["user_id", "month"]


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the first day of its UTC month, aliased as ``month``."""
    return F.trunc(utc_date(timestamp_col), "month").alias("month")


def build_monthly_profiles(
    decisions: DataFrame, first_plays: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one profile per user and month in ``decisions``, which must contain all plays for those months.

    ``first_plays`` has the ``ts`` at which each user first completed each title. Every metric is partially aggregated
    before the shuffle (active days use a bitmask), so a heavily used shared login does not cause skew.
    """
    plays = decisions.withColumn("month", truncate_to_month("ts"))
    play_date = utc_date("ts")
    active_days_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.dayofmonth(play_date) - 1)
    )
    monthly_stats = plays.groupBy(*PROFILE_KEY).agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("watch_count") >= 2).alias("rewatches"),
        F.count_if("download").alias("triggered"),
        F.bit_count(active_days_mask).alias("active_days"),
        F.length(F.array_max(F.split(F.bin(active_days_mask), "0"))).alias(
            "longest_streak"
        ),
        F.mode(F.weekday(play_date) + 1, deterministic=True).alias("peak_weekday"),
        F.mode(utc_hour("ts").cast("int"), deterministic=True).alias("peak_hour"),
    )
    new_titles = first_plays.groupBy("user_id", truncate_to_month("ts")).agg(
        F.count("*").alias("new_titles")
    )
    top_genres = (
        lookup_join(
            plays.select(*PROFILE_KEY, "item_id"),
            catalog.select("item_id", "genres"),
            ["item_id"],
            "inner",
        )
        .select(*PROFILE_KEY, F.explode(F.array_distinct("genres")).alias("genre"))
        .groupBy(*PROFILE_KEY)
        .agg(F.mode("genre", deterministic=True).alias("top_genre"))
    )
    return (
        monthly_stats.join(new_titles, PROFILE_KEY, "left")
        .fillna({"new_titles": 0})
        .join(top_genres, PROFILE_KEY, "left")
    )
