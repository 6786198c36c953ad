"""Viewing analytics over valid playback webhook events. Redelivered events are deduplicated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.addresses import in_network, ipv4_to_long
from medialytics.functions.logic import first_match, holds
from medialytics.functions.numbers import percent, percent_margin
from medialytics.functions.times import utc_date, utc_hour
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.ranking import first_per_key
from medialytics.operators.running import with_trailing_count
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.webhooks import PLAYBACK_STOP

TICKS_PER_SECOND = 10_000_000
USER_ITEM_KEY = ("user_id", "item_id")

# The home network and the private mesh network.
NETWORKS = {"local": "192.168.0.0/16", "tailnet": "100.64.0.0/10"}


def is_completed(policy: DownloadPolicy = DEFAULT_POLICY) -> Column:
    """Check whether an event is a playback stop at or beyond the completion threshold."""
    return holds(
        (F.col("event") == PLAYBACK_STOP)
        & (F.col("runtime_ticks") > 0)
        & (_completion_margin(policy) >= 0)
    )


def get_completed_plays(
    events: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per completed play, with the percentage watched."""
    completed_events = events.filter(is_completed(policy))
    return completed_events.select(
        "event_id", "ts", *USER_ITEM_KEY, _percent_watched()
    ).distinct()


def rolling_watch_count(
    plays: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add a rolling play count per user and title over the rewatch window, with both bounds inclusive."""
    return with_trailing_count(
        plays.select("event_id", "ts", *USER_ITEM_KEY),
        USER_ITEM_KEY,
        "ts",
        policy.rewatch_window,
        "watch_count",
    )


def update_watch_counts(
    plays: DataFrame, stored_plays: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return watch counts for new ``plays`` and for any ``stored_plays`` whose counts they increase.

    ``stored_plays`` must include the counted plays within one rewatch window before and after each new play. Extra rows
    and stale versions are safe: counts only increase, and incomplete history can only produce an undercount.
    """
    history = lookup_join(
        stored_plays,
        plays.select(*USER_ITEM_KEY).distinct(),
        USER_ITEM_KEY,
        "left_semi",
    )
    merged = (
        union_by_name([plays, history])
        .groupBy("event_id", "ts", *USER_ITEM_KEY)
        .agg(F.max("watch_count").alias("stored_count"))
    )
    recounted = with_trailing_count(
        merged, USER_ITEM_KEY, "ts", policy.rewatch_window, "watch_count"
    )
    return recounted.filter(
        F.col("watch_count") > F.coalesce("stored_count", F.lit(0))
    ).drop("stored_count")


def tracked_plays(plays: DataFrame, viewers: DataFrame) -> DataFrame:
    """Keep the plays of tracked users; guests and unknown users are dropped."""
    return lookup_join(
        plays, viewers.filter("tracked").select("user_id"), ["user_id"], "left_semi"
    )


def classify_networks(
    events: DataFrame, networks: Mapping[str, str] = NETWORKS
) -> DataFrame:
    """Label each event with the first network whose CIDR range contains its client IP, defaulting to ``remote``."""
    clients = events.select("event_id", "user_id", "client_ip").distinct()
    with_numeric_ip = clients.withColumn("_address", ipv4_to_long(F.col("client_ip")))
    rules = {
        label: in_network(F.col("_address"), cidr) for label, cidr in networks.items()
    }
    return with_numeric_ip.withColumn("network", first_match(rules, "remote")).drop(
        "_address"
    )


def aggregate_watch_patterns(events: DataFrame) -> DataFrame:
    """Aggregate each user's stop events, distinct titles and watch time by weekday, hour, client and play method."""
    stop_events = events.filter(F.col("event") == PLAYBACK_STOP)
    plays = stop_events.select(
        "event_id", "ts", *USER_ITEM_KEY, "position_ticks", "client", "play_method"
    ).distinct()
    buckets = {
        "weekday": (F.weekday(utc_date("ts")) + 1).cast("string"),
        "hour": utc_hour("ts").cast("string"),
    }
    watched_ticks = F.greatest("position_ticks", F.lit(0)).cast("double")
    return (
        plays.withColumns(buckets)
        .unpivot(
            [*USER_ITEM_KEY, "position_ticks"],
            [*buckets, "client", "play_method"],
            "dimension",
            "bucket",
        )
        .groupBy("user_id", "dimension", "bucket")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("item_id").alias("titles"),
            (F.sum(watched_ticks) / TICKS_PER_SECOND).alias("watch_seconds"),
        )
    )


def get_resume_positions(
    events: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest position per user and title, if it is past the start and below the completion threshold."""
    valid_positions = events.filter(F.col("position_ticks") >= 0)
    latest = first_per_key(
        valid_positions, USER_ITEM_KEY, [F.desc("ts"), F.desc("event_id")]
    )
    in_progress = latest.filter(
        (F.col("position_ticks") > 0) & (_completion_margin(policy) < 0)
    )
    return in_progress.select(
        *USER_ITEM_KEY, "event_id", "ts", "position_ticks", _percent_watched()
    )


def _completion_margin(policy: DownloadPolicy) -> Column:
    return percent_margin(
        F.col("position_ticks"), F.col("runtime_ticks"), policy.completion_pct
    )


def _percent_watched() -> Column:
    return percent(F.col("position_ticks"), F.col("runtime_ticks")).alias(
        "percent_watched"
    )
