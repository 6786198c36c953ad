"""Build the watch history by deduplicating overlapping history service responses to one row per play."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds
from medialytics.functions.times import MINUTE, add_duration, time_bucket_index
from medialytics.operators.joins import lookup_join
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.ranking import first_per_key, top, top_per_key
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy

PLAY_KEY = (*USER_ITEM_KEY, "played_at")


def explode_plays(lookups: DataFrame) -> DataFrame:
    """Explode lookups into one row per play, with its ``position`` in the response. ``played_at`` may be null."""
    exploded = lookups.select(
        *USER_ITEM_KEY,
        "lookup_id",
        "fetched_at",
        F.posexplode("plays").alias("position", "play"),
    )
    return exploded.select(
        *USER_ITEM_KEY, "play.*", "lookup_id", "fetched_at", "position"
    )


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the record from the most recent lookup."""
    return first_per_key(
        plays, PLAY_KEY, [F.desc("fetched_at"), F.desc("lookup_id"), "position"]
    )


def build_play_history(lookups: DataFrame) -> DataFrame:
    """Return the latest record for each user, title and play timestamp."""
    return deduplicate_plays(
        explode_plays(lookups).filter(F.col("played_at").isNotNull())
    )


def reconcile_plays(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Number each lookup's plays from 1 and label them ``kept`` (in the history), ``superseded`` or ``undated``.

    A lookup without plays produces one ``empty`` row, numbered 0.
    """
    exploded = lookups.select(
        "*", F.posexplode_outer("plays").alias("position", "play")
    )
    play_no = F.coalesce(F.col("position") + 1, F.lit(0)).alias("play_no")
    plays = exploded.select(
        "lookup_id", play_no, *USER_ITEM_KEY, "fetched_at", "play.*"
    )
    history_keys = history.select("lookup_id", play_no, F.lit(True).alias("chosen"))
    status = first_match(
        {
            "empty": F.col("play_no") == 0,
            "undated": F.col("played_at").isNull(),
            "kept": F.col("chosen"),
        },
        "superseded",
    )
    return plays.join(history_keys, ["lookup_id", "play_no"], "left").select(
        *plays.columns, status.alias("status")
    )


def filter_completed_history(
    history: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Filter the history to plays that reached the completion threshold."""
    return history.filter(F.col("percent_watched") >= policy.completion_pct)


def watch_counts(completed: DataFrame) -> DataFrame:
    """Count all-time completed plays per user and title, with the first and last timestamps."""
    return completed.groupBy(*USER_ITEM_KEY).agg(
        F.count("*").alias("watch_count"),
        F.min("played_at").alias("first_watched_at"),
        F.max("played_at").alias("last_watched_at"),
    )


def get_latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest lookup for each user and title."""
    return first_per_key(
        lookups, USER_ITEM_KEY, [F.desc("fetched_at"), F.desc("lookup_id")]
    )


def resolve_watch_counts(counts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the watch count and its ``source`` per user and title: the history, else the media server, else 0."""
    server_counts = get_latest_lookups(lookups).select(
        *USER_ITEM_KEY, F.col("play_count").alias("server_count")
    )
    history_counts = counts.select(
        *USER_ITEM_KEY, F.col("watch_count").alias("history_count")
    )
    sources = {
        "history": F.col("history_count").isNotNull(),
        "server": F.col("server_count").isNotNull(),
    }
    return server_counts.join(history_counts, list(USER_ITEM_KEY), "left").select(
        *USER_ITEM_KEY,
        "history_count",
        "server_count",
        F.coalesce("history_count", "server_count", F.lit(0)).alias("watch_count"),
        first_match(sources, "none").alias("source"),
    )


def recent_plays(history: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recent plays overall, per user and per title."""
    columns = [*PLAY_KEY, "percent_watched"]
    scopes = {"all": F.lit("all"), "user": F.col("user_id"), "item": F.col("item_id")}
    plays_by_scope = history.withColumns(scopes).unpivot(
        columns, list(scopes), "scope", "scope_id"
    )
    latest = top_per_key(
        plays_by_scope, ["scope", "scope_id"], [F.desc("played_at"), *USER_ITEM_KEY], n
    )
    return latest.select("scope", "scope_id", "place", *columns)


def top_rewatched(counts: DataFrame, catalog: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` titles with the most rewatches (plays after each user's first)."""
    totals = (
        counts.filter(F.col("watch_count") >= 2)
        .groupBy("item_id")
        .agg(
            F.sum(F.col("watch_count") - 1).alias("rewatches"),
            F.count("*").alias("rewatchers"),
        )
    )
    with_titles = totals.join(catalog.select("item_id", "title"), "item_id", "left")
    top_titles = top(with_titles, [F.desc("rewatches"), "item_id"], k)
    return top_titles.select("item_id", "place", "title", "rewatches", "rewatchers")


def audit_sync(
    plays: DataFrame,
    history: DataFrame,
    tolerance: timedelta = MINUTE,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find completed webhook plays that are missing or incomplete in the history, matching within ``tolerance``.

    Timestamps are grouped into buckets of width ``tolerance``. A history play matches its entire bucket,
    the end of the previous bucket and the start of the next. Each bucket is aggregated to just those two
    bounds, so a webhook play joins at most one row regardless of how many history plays are nearby.
    """
    offset = F.col("side")
    played_at = F.col("played_at")
    ts = F.col("ts")
    match_start = F.when(offset <= 0, add_duration(played_at, -tolerance))
    match_end = F.when(offset == 1, add_duration(played_at, tolerance))
    is_completed = F.col("percent_watched") >= policy.completion_pct
    bounds = (
        history.withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            *USER_ITEM_KEY,
            (time_bucket_index(played_at, tolerance) + offset).alias("slot"),
        )
        .agg(
            F.min(match_start).alias("any_from"),
            F.max(match_end).alias("any_until"),
            F.min(F.when(is_completed, match_start)).alias("finished_from"),
            F.max(F.when(is_completed, match_end)).alias("finished_until"),
        )
    )
    joined = lookup_join(
        plays.withColumn("slot", time_bucket_index(ts, tolerance)),
        bounds,
        [*USER_ITEM_KEY, "slot"],
    )
    unmatched = joined.filter(
        ~holds((ts >= F.col("finished_from")) | (ts <= F.col("finished_until")))
    )
    history_keys = (
        history.select(*USER_ITEM_KEY).distinct().withColumn("has_history", F.lit(True))
    )
    problem = first_match(
        {
            "no_history": F.col("has_history").isNull(),
            "play_missing": ~holds(
                (ts >= F.col("any_from")) | (ts <= F.col("any_until"))
            ),
        },
        "not_completed",
    )
    return lookup_join(unmatched, history_keys, USER_ITEM_KEY).select(
        "event_id", "ts", *USER_ITEM_KEY, problem.alias("problem")
    )
