"""Queries on playback events and the watch history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from medialytics.jobs import playback as jobs
from medialytics.jobs import viewer_dashboard
from medialytics.learning import preferences, rewatch
from medialytics.operators import decisions, history, playback
from medialytics.plans.inputs import (
    AS_OF,
    read_completed_history,
    read_completed_plays,
    read_play_history,
    read_valid_events,
)
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.tables import read_table, read_tables
from medialytics.sources.webhooks import PLAYBACK_STOP
from medialytics.streaming import playback as live
from medialytics.streaming import sessions
from medialytics.workspace import make_unique_folder_uri

REWATCH_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
TASTE_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def ingest_playback_webhooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate raw webhooks, store typed events partitioned by day and quarantine invalid messages."""
    return jobs.ingest_webhooks(
        read_table(spark, data_dir, "playback_webhooks"),
        out or make_unique_folder_uri(spark, "events"),
    )


def completed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playback stop events that reached at least 90% of the runtime."""
    return read_completed_plays(spark, data_dir)


def tracked_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed plays for tracked users, excluding guests."""
    return playback.tracked_plays(
        read_completed_plays(spark, data_dir), read_table(spark, data_dir, "viewers")
    )


def rolling_watch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each completed play, count the user's completed plays of that title in the trailing 90 days."""
    return playback.rolling_watch_count(read_completed_plays(spark, data_dir))


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each completed play with catalog metadata, the matching library movie and a tracked-user flag."""
    catalog, library, viewers = read_tables(
        spark, data_dir, "catalog_titles", "library_movies", "viewers"
    )
    titles = decisions.enrich_titles(catalog, library)
    return decisions.enrich_plays(
        read_completed_plays(spark, data_dir), titles, viewers
    ).select(
        "event_id",
        *playback.USER_ITEM_KEY,
        "title",
        "item_type",
        "release_year",
        "rating",
        "tracked",
        "movie_id",
        "is_local"
    )


def classify_client_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event's client IP as home network, private mesh network or external."""
    return playback.classify_networks(
        read_valid_events(spark, data_dir, details=["client_ip"])
    )


def user_watch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's plays by weekday, hour, client and play method."""
    return playback.aggregate_watch_patterns(
        read_valid_events(
            spark, data_dir, PLAYBACK_STOP, details=["client", "play_method"]
        )
    )


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continue-watching list: the latest playback position per user and unfinished title."""
    return playback.get_resume_positions(read_valid_events(spark, data_dir))


def watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lifetime completed plays per user and title, as recorded by the history service."""
    return history.watch_counts(read_completed_history(spark, data_dir))


def resolve_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the watch count per user and title from the history, falling back to the media server."""
    return history.resolve_watch_counts(
        watch_counts(spark, data_dir), read_table(spark, data_dir, "watch_lookups")
    )


def recent_plays(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most recent plays overall, per user and per title."""
    return history.recent_plays(read_play_history(spark, data_dir), limit)


def top_rewatched(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Return the most frequently rewatched titles."""
    return history.top_rewatched(
        watch_counts(spark, data_dir),
        read_table(spark, data_dir, "catalog_titles"),
        limit,
    )


def audit_history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed plays that the history service missed or recorded as incomplete."""
    return history.audit_sync(
        read_completed_plays(spark, data_dir), read_play_history(spark, data_dir)
    )


def predict_rewatch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = REWATCH_CUTOFF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train a model of 90-day rewatch probability and score first watches after ``cutoff``."""
    catalog = read_table(spark, data_dir, "catalog_titles")
    out = out or make_unique_folder_uri(spark, "rewatch")
    return rewatch.predict_rewatch(
        read_completed_history(spark, data_dir), catalog, cutoff, as_of, out
    )


def learn_viewer_preferences(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = TASTE_CUTOFF,
) -> DataFrame:
    """Train a preference model and recommend ten unwatched titles per user."""
    catalog = read_table(spark, data_dir, "catalog_titles")
    out = out or make_unique_folder_uri(spark, "taste")
    return preferences.learn_preferences(
        read_completed_history(spark, data_dir), catalog, cutoff, out
    )
