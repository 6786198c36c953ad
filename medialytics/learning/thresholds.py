"""Tune each user's rewatch threshold based on whether they used the downloads they triggered."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds
from medialytics.functions.times import add_duration
from medialytics.operators.catalog import add_title_flags
from medialytics.operators.decisions import is_instant_download
from medialytics.operators.joins import lookup_join
from medialytics.operators.movies import downloads, match_titles_to_movies
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.running import with_trailing_count
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy


@dataclass(frozen=True)
class TuningConfig:
    """Settings that control when a threshold is raised or lowered by one.

    The use rate is Laplace-smoothed with one extra used and one extra unused download. With the defaults,
    it takes two unused downloads and no used ones to raise a threshold, and the reverse to lower it.
    """

    raise_below: float = 0.3
    lower_above: float = 0.7
    lowest: int = 1
    highest: int = 5
    # How long a download must be on disk before it counts as used or unused.
    grace: timedelta = timedelta(days=30)


DEFAULT_TUNING = TuningConfig()


def attribute_downloads(
    completed: DataFrame,
    catalog: DataFrame,
    library: DataFrame,
    viewers: DataFrame,
    as_of: datetime,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Attribute each download to the tracked users who triggered it, and flag whether they ``used`` it after import.

    A user triggered a download if their play count within the rewatch window reached their threshold by import time.
    Titles that are downloaded on any first watch are excluded, because they carry no signal about thresholds.
    """
    downloaded = downloads(library, policy)
    titles = add_title_flags(catalog, policy).filter(~is_instant_download(policy))
    files = downloaded.select("movie_id", "imported_at", "size_bytes")
    movies = lookup_join(
        match_titles_to_movies(titles, downloaded, policy), files, ["movie_id"]
    )
    plays = completed.filter(F.col("played_at") <= F.lit(as_of)).select(
        *USER_ITEM_KEY, "played_at"
    )
    plays = lookup_join(
        plays, _current_thresholds(viewers, policy), ["user_id"], "inner"
    )
    plays = lookup_join(
        plays, movies.select("item_id", *files.columns), ["item_id"], "inner"
    )
    after_import = F.col("played_at") > F.col("imported_at")
    meets_threshold = F.col("watch_count") >= F.col("current_threshold")
    return (
        with_trailing_count(
            plays, USER_ITEM_KEY, "played_at", policy.rewatch_window, "watch_count"
        )
        .groupBy("user_id", *files.columns)
        .agg(
            F.bool_or(meets_threshold & ~after_import).alias("prompted"),
            F.bool_or(after_import).alias("used"),
        )
        .filter("prompted")
        .drop("prompted")
    )


def tune_thresholds(
    attributed_downloads: DataFrame,
    viewers: DataFrame,
    as_of: datetime,
    last_tuned: datetime | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return download usage statistics and the current and new thresholds for each tracked user.

    Only downloads whose grace period ended after ``last_tuned`` and by ``as_of`` are included, so successive runs
    count each download exactly once.
    """
    is_used = F.col("used")
    grace_ends_at = add_duration("imported_at", tuning.grace)
    if last_tuned:
        attributed_downloads = attributed_downloads.filter(
            grace_ends_at > F.lit(last_tuned)
        )
    usage_stats = (
        attributed_downloads.filter(grace_ends_at <= F.lit(as_of))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("downloads"),
            F.count_if(is_used).alias("used_downloads"),
            F.sum(F.when(~is_used, F.col("size_bytes"))).alias("unused_bytes"),
        )
    )
    current_threshold = F.col("current_threshold")
    use_rate = F.col("use_rate")
    step = first_match(
        {
            1: (use_rate < tuning.raise_below) & (current_threshold < tuning.highest),
            -1: (use_rate > tuning.lower_above) & (current_threshold > tuning.lowest),
        },
        0,
    )
    return (
        _current_thresholds(viewers, policy)
        .join(usage_stats, "user_id", "left")
        .fillna(0)
        .withColumn(
            "use_rate", (F.col("used_downloads") + 1) / (F.col("downloads") + 2)
        )
        .withColumn("new_threshold", current_threshold + step)
        .withColumn(
            "action", first_match({"raise": step > 0, "lower": step < 0}, "keep")
        )
    )


def apply_thresholds(viewers: DataFrame, tuned_thresholds: DataFrame) -> DataFrame:
    """Return the viewers with their tuned thresholds, for use as overrides in download decisions."""
    joined = viewers.join(
        tuned_thresholds.select("user_id", "new_threshold"), "user_id", "left"
    )
    return joined.withColumn(
        "watch_threshold", F.coalesce("new_threshold", "watch_threshold")
    ).drop("new_threshold")


def _current_thresholds(viewers: DataFrame, policy: DownloadPolicy) -> DataFrame:
    current_threshold = F.coalesce(
        "watch_threshold", F.lit(policy.watch_threshold)
    ).alias("current_threshold")
    return viewers.filter(holds("tracked")).select("user_id", current_threshold)
