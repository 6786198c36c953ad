"""Incremental sessionization of playback events that may arrive out of order.

Spark's session window emits a session only after the watermark closes it, and drops events that
arrive later. This module instead merges each batch with the stored sessions it may affect, so open
sessions are visible and an event that is weeks late can still merge two sessions. Sessions are
partitioned by end month, so a batch reads back only as far as its earliest event.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.functions.logic import holds
from medialytics.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    add_duration,
    time_bucket_index,
)
from medialytics.operators.joins import lookup_join
from medialytics.operators.playback import USER_ITEM_KEY, is_completed
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import UpsertTable
from medialytics.sources.webhooks import get_valid_deliveries
from medialytics.streaming.late_rows import DeliveryStream
from medialytics.streaming.runner import DEFAULT_SETTINGS, StreamSettings
from medialytics.workspace import materialize_with_metrics

SESSION_GAP = 30 * MINUTE


def events_to_spans(events_df: DataFrame) -> DataFrame:
    """Convert deduplicated events with a ``completed`` flag into single-event sessions."""
    return events_df.select(
        *USER_ITEM_KEY,
        F.col("ts").alias("started_at"),
        F.col("ts").alias("ended_at"),
        F.lit(1).cast("bigint").alias("events"),
        F.col("position_ticks").alias("furthest_ticks"),
        "completed",
    )


def merge_spans(spans_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans of the same user and item that are at most ``gap`` apart.

    Spans that start in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per bucket, even for hot keys.
    """
    window = Window.partitionBy(*USER_ITEM_KEY).orderBy("started_at")
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed_df = _aggregate_spans(spans_df, time_bucket_index("started_at", gap))
    flagged_df = bucketed_df.withColumn(
        "opens", ~holds(F.col("started_at") <= add_duration(max_prev_end, gap))
    )
    return _aggregate_spans(
        flagged_df.withColumn("session", F.count_if("opens").over(window)),
        F.col("session"),
    )


def sessions_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of all sessions, including open ones."""
    schema = """
        user_id string, item_id string, started_at timestamp, ended_at timestamp, events bigint,
        furthest_ticks bigint, completed boolean"""
    key = [*USER_ITEM_KEY, "started_at", "ended_at"]
    return UpsertTable(
        spark,
        f"{out}/sessions",
        schema,
        key,
        day_of="ended_at",
        days_per_folder=30,
        bucket_by=USER_ITEM_KEY,
    )


def start_sessions(
    webhooks: DataFrame,
    out: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    gap: timedelta = SESSION_GAP,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Sessionize a webhook stream and upsert the results into the sessions table."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = sessions_table(batch_df.sparkSession, out)
        new_spans_df, metrics = materialize_with_metrics(
            _aggregate_spans(
                events_to_spans(batch_df), time_bucket_index("started_at", gap)
            ),
            earliest=F.min(F.unix_micros("started_at")),
            slots=F.collect_set(table.slot()),
        )
        # Event counts are additive, so skip batches that are already committed to avoid double counting.
        label = f"batch-{batch_id}"
        if metrics["earliest"] is None or table.revisions.holds(label):
            return
        min_end_micros = metrics["earliest"] - to_micros(gap)
        predicate = table.in_slots(metrics["slots"]) & (
            F.col("ended_at") >= F.timestamp_micros(F.lit(min_end_micros))
        )
        cutoffs_df = new_spans_df.groupBy(*USER_ITEM_KEY).agg(
            add_duration(F.min("started_at"), -gap).alias("reach")
        )
        existing_df = table.around(
            [min_end_micros // to_micros(DAY)], after=math.inf
        ).read(predicate, among=cutoffs_df.select(*USER_ITEM_KEY))
        affected_df = (
            lookup_join(existing_df, cutoffs_df, USER_ITEM_KEY)
            .filter(F.col("ended_at") >= F.col("reach"))
            .drop("reach")
        )
        table.upsert(
            merge_spans(new_spans_df.unionByName(affected_df), gap),
            deletes=affected_df,
            label=label,
        )

    completed = is_completed(policy).alias("completed")
    events_df = get_valid_deliveries(webhooks).select(
        "event_id", "ts", *USER_ITEM_KEY, "position_ticks", completed
    )
    return DeliveryStream(events_df, "event_id", "ts", out, settings).start_once(
        merge_batch
    )


def _aggregate_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = spans_df.groupBy(*USER_ITEM_KEY, group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.max("furthest_ticks").alias("furthest_ticks"),
        F.bool_or("completed").alias("completed"),
    )
    return aggregated_df.drop("group")
