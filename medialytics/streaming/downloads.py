"""Streaming job that makes download decisions and issues requests from webhooks.

The decisions table holds every finished play, so it also serves as the job's state: each micro-batch is
evaluated with the stored plays for the same users and titles, using the same operators as the batch job.
The table is partitioned by month and bucketed by user and title. A micro-batch reads only the months within
the rewatch window of its plays, so its cost does not grow with history. Small batches also prune by hash slot.
"""

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.functions.times import DAY, epoch_day
from medialytics.jobs.downloads import outbox, parse_relevant_messages
from medialytics.jobs.playback import quarantine_messages
from medialytics.operators import decisions
from medialytics.operators.joins import lookup_join
from medialytics.operators.logs import LATENCY_TARGET_MS
from medialytics.operators.playback import USER_ITEM_KEY, update_watch_counts
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import UpsertTable
from medialytics.streaming.runner import DEFAULT_SETTINGS, StreamSettings, start
from medialytics.workspace import materialize_with_metrics

PLAY_PARTITIONING = {"day_of": "ts", "days_per_folder": 30, "bucket_by": USER_ITEM_KEY}


def decisions_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table that holds the current decision for each finished play."""
    schema = """
        user_id string, item_id string, ts timestamp, event_id bigint, watch_count bigint,
        download boolean, reason string, tracked boolean, movie_id bigint"""
    return UpsertTable(
        spark, f"{out}/decisions", schema, ["event_id"], **PLAY_PARTITIONING
    )


def timings_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table that records each batch's duration and whether it met the latency target."""
    schema = "batch_id bigint, elapsed_ms bigint, on_target boolean"
    return UpsertTable(spark, f"{out}/batch_timings", schema, ["batch_id"])


def start_downloads(
    webhooks: DataFrame,
    out: str,
    titles: DataFrame,
    viewers: DataFrame,
    settings: StreamSettings = DEFAULT_SETTINGS,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start a stream that updates ``decisions``, ``outbox``, ``bad_messages`` and ``batch_timings`` under ``out``.

    ``titles`` is the output of ``enrich_titles`` with library data. Every batch reads it, so it is best materialized.
    """

    def process_plays(plays: DataFrame, days: list[int], slots: list[int]) -> None:
        table = decisions_table(plays.sparkSession, out)
        window_days = math.ceil(policy.rewatch_window / DAY)
        watch_counts_df = update_watch_counts(
            plays,
            table.around(days, window_days, window_days).read_all_versions(
                table.in_slots(slots)
            ),
            policy,
        )
        decisions_df = decisions.apply_download_rules(
            decisions.enrich_plays(watch_counts_df, titles, viewers), policy
        )
        decisions_df, metrics = materialize_with_metrics(
            decisions_df.select(*table.columns, "is_local", "queue_state"),
            wanted=F.count_if(
                decisions.is_download_approved() & decisions.is_requestable()
            ),
        )
        # Write to the outbox first: once the decisions are stored, a retried batch finds no new plays.
        if metrics["wanted"]:
            outbox(plays.sparkSession, out).issue(
                decisions.get_pending_downloads(
                    decisions_df.filter(decisions.is_download_approved())
                )
            )
        table.upsert(decisions_df)

    table = decisions_table(webhooks.sparkSession, out)
    return start_decision_stream(
        parse_relevant_messages(webhooks, policy), table, process_plays, out, settings
    )


def start_decision_stream(
    messages: DataFrame,
    table: UpsertTable,
    process_plays: Callable[[DataFrame, list[int], list[int]], None],
    out: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that quarantines invalid messages, processes valid plays and records batch durations.

    ``process_plays`` receives the plays, their epoch days and their hash slots in ``table``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        is_play = F.col("error").isNull()
        days, slots = (
            F.collect_set(F.when(is_play, expr))
            for expr in (epoch_day("ts"), table.slot())
        )
        batch_df, metrics = materialize_with_metrics(
            batch_df, bad=F.count("error"), days=days, slots=slots
        )
        if metrics["bad"]:
            quarantine_messages(batch_df, out)
        if metrics["days"]:
            process_plays(batch_df.filter(is_play), metrics["days"], metrics["slots"])
        _record_timing(
            timings_table(batch_df.sparkSession, out),
            batch_id,
            int(1000 * (time.monotonic() - start_time)),
        )

    return start(messages, process_batch, out, settings)


def read_decisions_with_requests(spark: SparkSession, out: str) -> DataFrame:
    """Read the stored decisions, setting ``requested_movie_id`` for approved downloads whose movie is in the outbox."""
    requests_df = (
        outbox(spark, out).requests().select("movie_id", F.lit(True).alias("requested"))
    )
    decisions_df = lookup_join(
        decisions_table(spark, out).read(), requests_df, ["movie_id"]
    )
    movie_id = F.when(
        decisions.is_download_approved() & F.col("requested"), F.col("movie_id")
    )
    output_cols = (
        "event_id",
        "ts",
        *USER_ITEM_KEY,
        "watch_count",
        "download",
        "reason",
    )
    return decisions_df.select(*output_cols, movie_id.alias("requested_movie_id"))


def _record_timing(timings: UpsertTable, batch_id: int, elapsed_ms: int) -> None:
    metric_cols = {
        "elapsed_ms": F.lit(elapsed_ms).cast("bigint"),
        "on_target": F.lit(elapsed_ms < LATENCY_TARGET_MS),
    }
    timings.upsert(
        timings.spark.range(batch_id, batch_id + 1, numPartitions=1)
        .toDF("batch_id")
        .withColumns(metric_cols)
    )
