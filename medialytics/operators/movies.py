"""Reports on local, missing and unused movies in the movie manager's library.

The library shares no id with the catalog, so they are joined on normalized title and release year.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds
from medialytics.functions.text import normalize_text
from medialytics.functions.times import DAY, to_micros, add_duration, utc_date
from medialytics.operators.joins import lookup_join
from medialytics.operators.ranking import first_per_key
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy

TITLE_JOIN_KEY = ("_title", "release_year")
ACTIVE_QUEUE_STATES = ("queued", "started")


def is_local(policy: DownloadPolicy = DEFAULT_POLICY) -> Column:
    """Check whether a movie has a file on local disk rather than a link to cloud storage."""
    return holds(F.col("has_file") & F.col("folder").startswith(policy.local_root))


def is_queued() -> Column:
    """Check whether a movie's download is queued or in progress."""
    return holds(F.col("queue_state").isin(*ACTIVE_QUEUE_STATES))


def match_titles_to_movies(
    catalog: DataFrame, library: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Join each catalog title to the matching library movie with the lowest id, dropping unmatched titles."""
    movies = first_per_key(with_title_join_key(library), TITLE_JOIN_KEY, ["movie_id"])
    movie_lookup = movies.select(
        *TITLE_JOIN_KEY,
        "movie_id",
        "tags",
        "queue_state",
        is_local(policy).alias("is_local")
    )
    return lookup_join(
        with_title_join_key(catalog).select("item_id", *TITLE_JOIN_KEY),
        movie_lookup,
        TITLE_JOIN_KEY,
        "inner",
    ).drop(*TITLE_JOIN_KEY)


def missing_media(library: DataFrame) -> DataFrame:
    """Return movies with no file and no active download."""
    missing = library.filter(~holds("has_file") & ~is_queued())
    return missing.select("movie_id", "title", "release_year", "queue_state")


def downloads(library: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return local movies with a known import time."""
    return library.filter(is_local(policy) & F.col("imported_at").isNotNull())


def downloaded_not_rewatched(
    library: DataFrame,
    catalog: DataFrame,
    completed_plays: DataFrame,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return downloads with no completed play after import, along with their earlier play counts."""
    download_usage = _with_usage(downloads(library, policy), catalog, completed_plays)
    return download_usage.filter(
        ~holds(F.col("last_played_at") > F.col("imported_at"))
    ).select(
        "movie_id",
        "title",
        "imported_at",
        "size_bytes",
        F.coalesce("plays", F.lit(0)).alias("earlier_plays"),
    )


def find_eviction_candidates(
    library: DataFrame,
    catalog: DataFrame,
    completed_plays: DataFrame,
    as_of: datetime,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return local movies with no import or completed play within the idle limit. Classics are never evicted."""
    now = F.lit(as_of)
    idle_micros = F.unix_micros(now) - F.unix_micros("idle_since")
    return (
        _with_usage(library.filter(is_local(policy)), catalog, completed_plays)
        .withColumn("idle_since", F.greatest("imported_at", "last_played_at"))
        .filter(F.col("idle_since") < add_duration(now, -policy.idle_limit))
        .filter(~holds(F.col("best_rating") >= policy.classic_rating))
        .withColumn(
            "idle_days",
            F.call_function("div", idle_micros, F.lit(to_micros(DAY))).cast("int"),
        )
        .select("movie_id", "folder", "idle_since", "idle_days", "size_bytes")
    )


def weekly_download_summary(
    library: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Total imported movies and bytes by week, starting Monday. The running total's window has only one row per week."""
    import_date = utc_date("imported_at")
    return (
        downloads(library, policy)
        .groupBy(F.date_sub(import_date, F.weekday(import_date)).alias("week_start"))
        .agg(
            F.count("*").alias("movies"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
        )
        .withColumn(
            "running_bytes", F.sum("total_bytes").over(Window.orderBy("week_start"))
        )
    )


def diagnose_stalled_downloads(triggers: DataFrame, movies: DataFrame) -> DataFrame:
    """Classify why triggered titles are still not local. ``movies`` is the output of :func:`match_titles_to_movies`."""
    trigger_stats = triggers.groupBy("item_id").agg(
        F.count("*").alias("triggers"), F.max("logged_at").alias("last_triggered_at")
    )
    cause = first_match(
        {
            "not_in_library": F.col("movie_id").isNull(),
            "in_queue": is_queued(),
            "failed": F.col("queue_state") == "failed",
        },
        "not_queued",
    )
    stalled = trigger_stats.join(movies, "item_id", "left").filter(~holds("is_local"))
    return stalled.select(
        "item_id", "movie_id", "triggers", "last_triggered_at", cause.alias("cause")
    )


def with_title_join_key(titles: DataFrame) -> DataFrame:
    """Add the normalized title to catalog or library rows, dropping those with a null ``TITLE_JOIN_KEY`` column."""
    return titles.withColumn("_title", normalize_text("title")).dropna(
        subset=list(TITLE_JOIN_KEY)
    )


def _with_usage(
    movies: DataFrame, catalog: DataFrame, completed_plays: DataFrame
) -> DataFrame:
    """Add the play count, last play time and highest rating across all catalog titles matching each movie.

    The catalog is pre-aggregated by join key, so duplicate keys on both sides cannot fan out the join.
    """
    usage_by_item = completed_plays.groupBy("item_id").agg(
        F.count("*").alias("plays"), F.max("played_at").alias("last_played_at")
    )
    usage_by_join_key = (
        with_title_join_key(catalog)
        .join(usage_by_item, "item_id", "left")
        .groupBy(*TITLE_JOIN_KEY)
        .agg(
            F.sum("plays").alias("plays"),
            F.max("last_played_at").alias("last_played_at"),
            F.max("rating").alias("best_rating"),
        )
    )
    return lookup_join(
        movies.withColumn("_title", normalize_text("title")),
        usage_by_join_key,
        TITLE_JOIN_KEY,
    )
