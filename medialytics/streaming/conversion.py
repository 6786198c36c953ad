"""Streaming job that plans conversions from import notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.operators.conversion import conversion_plan
from medialytics.sources.store import UpsertTable
from medialytics.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    start_upsert_stream,
)


def work_queue_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the conversion queue table: one plan per imported file, based on its first notification."""
    schema = "file_path string, conversion_id bigint, attempted_at timestamp, input_bytes bigint, plan string"
    return UpsertTable(spark, f"{out}/conversion_queue", schema, ["file_path"])


def start_import_planning(
    notices: DataFrame, out: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a stream that queues a plan for each new file, ignoring later notifications for the same file."""
    first_notice = F.min(
        F.struct("conversion_id", "attempted_at", "input_bytes", "plan", "batch_time")
    )
    # In a stream, current_timestamp() is the batch time, so it shows whether the first notification is in this batch.
    new_plans = (
        notices.withColumns(
            {"plan": conversion_plan(), "batch_time": F.current_timestamp()}
        )
        .groupBy("file_path")
        .agg(first_notice.alias("first"), F.max("batch_time").alias("last_batch_time"))
        .filter(F.col("first.batch_time") == F.col("last_batch_time"))
        .select("file_path", "first.*")
    )
    return start_upsert_stream(
        new_plans, work_queue_table(notices.sparkSession, out), out, settings
    )
