"""Shared helpers for streaming jobs: reading the file source and starting queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from medialytics.session import session_settings
from medialytics.sources.store import UpsertTable
from medialytics.sources.tables import SCHEMAS
from medialytics.workspace import scratch_scope, get_task_count

_SPLIT_BYTES = 128 << 20

# A high-volume stream accumulates many keys within days, so keep state on executor disks rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Evict expired state in the next batch that has data. A separate no-data batch would double the latency.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state retention settings. Without an ``interval``, a job processes the available data and stops.

    State covers the last ``remembered_days`` of event time. Older rows require reading their day from storage, but
    results are the same. A job uses the shortest retention it has ever run with, since older state has been evicted.
    """

    interval: timedelta | None = None
    remembered_days: int = 2


DEFAULT_SETTINGS = StreamSettings()


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def read_file_stream(
    spark: SparkSession, input_path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files arriving in ``input_path`` as a stream, using a raw table's declared schema.

    A backlog is processed in batches of one full input split per task.
    """
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table_name])
    return reader.option(
        "maxBytesPerTrigger", get_task_count(spark) * _SPLIT_BYTES
    ).load(input_path)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to ``write_batch``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but joins within a batch can still use it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_scope():
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
    )
    trigger = (
        {"processingTime": format_duration(settings.interval)}
        if settings.interval
        else {"availableNow": True}
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(get_task_count(stream_df.sparkSession))
    }
    with session_settings(stream_df.sparkSession, _STATE_SETTINGS | shuffle_conf):
        return writer.trigger(**trigger).start()


def start_upsert_stream(
    updates_df: DataFrame,
    table: UpsertTable,
    output_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``. Rows are totals rather than deltas, so replaying a batch is safe."""
    return start(
        updates_df, lambda batch_df, _: table.upsert(batch_df), output_path, settings
    )
