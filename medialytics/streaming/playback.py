"""Streaming jobs over webhook events: watch state, playback loop alerts and rate limiting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.functions.times import MINUTE
from medialytics.operators.joins import union_by_name
from medialytics.operators.playback import USER_ITEM_KEY, is_completed
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import UpsertTable
from medialytics.sources.webhooks import PLAYBACK_START, get_valid_deliveries
from medialytics.streaming.late_rows import DeliveryStream
from medialytics.streaming.runner import DEFAULT_SETTINGS, StreamSettings


def watch_state_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table holding the completed play count and latest event per user and item."""
    schema = """
        user_id string, item_id string, play_count bigint, last_event string, last_seen_at timestamp,
        position_ticks bigint, last_event_id bigint"""
    return UpsertTable(
        spark, f"{out}/watch_state", schema, USER_ITEM_KEY, bucket_by=USER_ITEM_KEY
    )


def start_watch_state(
    webhooks: DataFrame,
    out: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain the watch state table. Late events add to the play count but never overwrite a newer position."""
    column_mapping = {
        "ts": "last_seen_at",
        "event_id": "last_event_id",
        "event": "last_event",
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = watch_state_table(batch_df.sparkSession, out)
        # Play counts are additive, so skip batches that are already committed to avoid double counting.
        label = f"batch-{batch_id}"
        if table.revisions.holds(label):
            return
        slots = batch_df.agg(F.collect_set(table.slot())).first()[0]
        existing_df = table.read(
            table.in_slots(slots), among=batch_df.select(*USER_ITEM_KEY).distinct()
        )
        latest = F.max(F.struct(*column_mapping.values(), "position_ticks")).alias(
            "newest"
        )
        grouped = union_by_name(
            [batch_df.withColumnsRenamed(column_mapping), existing_df]
        ).groupBy(*USER_ITEM_KEY)
        table.upsert(
            grouped.agg(F.sum("play_count").alias("play_count"), latest).select(
                "*", "newest.*"
            ),
            label=label,
        )

    play_count = is_completed(policy).cast("bigint").alias("play_count")
    events_df = get_valid_deliveries(webhooks).select(
        *USER_ITEM_KEY, *column_mapping, "position_ticks", play_count
    )
    return DeliveryStream(events_df, "event_id", "ts", out, settings).start_once(
        merge_batch
    )


def loop_alerts_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of windows in which a user started the same item too often."""
    schema = "user_id string, item_id string, window_start timestamp, window_end timestamp, starts bigint"
    return UpsertTable(
        spark, f"{out}/loop_alerts", schema, [*USER_ITEM_KEY, "window_start"]
    )


def start_loop_alerts(
    webhooks: DataFrame,
    out: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    length: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    min_starts: int = 5,
) -> StreamingQuery:
    """Emit an alert for each sliding window with at least ``min_starts`` playback starts for a user and item."""

    def detect_loops(starts_df: DataFrame) -> DataFrame:
        return (
            starts_df.groupBy(*USER_ITEM_KEY, "window")
            .agg(F.count("*").alias("starts"))
            .filter(F.col("starts") >= min_starts)
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    events_df = get_valid_deliveries(webhooks, PLAYBACK_START).select(
        "event_id", "ts", *USER_ITEM_KEY
    )
    table = loop_alerts_table(webhooks.sparkSession, out)
    return DeliveryStream(events_df, "event_id", "ts", out, settings).start_windows(
        USER_ITEM_KEY, detect_loops, table, length, slide
    )


def throttled_events_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table holding each period's emitted event and suppressed event count."""
    schema = """
        user_id string, item_id string, event string, period_start timestamp, event_id bigint,
        ts timestamp, suppressed bigint"""
    return UpsertTable(
        spark,
        f"{out}/throttled_events",
        schema,
        [*USER_ITEM_KEY, "event", "period_start"],
    )


def start_throttle(
    webhooks: DataFrame,
    out: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    period: timedelta = MINUTE,
) -> StreamingQuery:
    """Keep the earliest event per user, item, event type and period, regardless of arrival order."""
    throttle_key = [*USER_ITEM_KEY, "event"]

    def get_earliest_events(windowed_df: DataFrame) -> DataFrame:
        return (
            windowed_df.groupBy(*throttle_key, "window")
            .agg(
                F.min(F.struct("ts", "event_id")).alias("earliest"),
                (F.count("*") - 1).alias("suppressed"),
            )
            .select("*", F.col("window.start").alias("period_start"), "earliest.*")
        )

    events_df = get_valid_deliveries(webhooks).select("event_id", "ts", *throttle_key)
    table = throttled_events_table(webhooks.sparkSession, out)
    return DeliveryStream(events_df, "event_id", "ts", out, settings).start_windows(
        throttle_key, get_earliest_events, table, period
    )
