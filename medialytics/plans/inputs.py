"""Input readers shared by queries across subjects.

A data directory may contain either a raw table or the table an ingestion job stored in its place: ``events`` for
webhooks, ``watch_history`` for lookups, ``log_lines``, ``conversion_attempts``, and ``assets``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.jobs.conversion import attempts_table
from medialytics.jobs.logs import dated_lines_table, stored_lines
from medialytics.jobs.photo_import import PhotoLibrary
from medialytics.jobs.playback import events_table, history_table
from medialytics.operators import history, playback
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import AppendTable, UpsertTable
from medialytics.sources.tables import read_table
from medialytics.sources.webhooks import PLAYBACK_STOP, get_valid_deliveries
from medialytics.workspace import exists

# Default reference timestamps. Queries never read the system clock, so reruns are deterministic.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
NIGHTLY_RUN = AS_OF.replace(hour=3)


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the ingested events if ``data_dir`` contains them instead of raw webhooks; otherwise return ``None``."""
    table = events_table(spark, data_dir)
    return (
        table.read()
        if _should_use_stored_table(table, data_dir, "playback_webhooks")
        else None
    )


def read_valid_events(
    spark: SparkSession,
    data_dir: str,
    event: str | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Read valid playback events, optionally filtered by type. Redeliveries may still appear as duplicate rows."""
    if (events := read_stored_events(spark, data_dir)) is None:
        return get_valid_deliveries(
            read_table(spark, data_dir, "playback_webhooks"), event, details
        )
    return events.filter(F.col("event") == event) if event else events


def read_completed_plays(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read completed plays from the webhook events."""
    return playback.get_completed_plays(
        read_valid_events(spark, data_dir, PLAYBACK_STOP), policy
    )


def read_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all plays recorded by the history service."""
    if _should_use_stored_table(
        table := history_table(spark, data_dir), data_dir, "watch_lookups"
    ):
        return table.read()
    return history.build_play_history(read_table(spark, data_dir, "watch_lookups"))


def read_completed_history(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read completed plays recorded by the history service."""
    return history.filter_completed_history(read_play_history(spark, data_dir), policy)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines of all services."""
    if _should_use_stored_table(
        dated_lines_table(spark, data_dir), data_dir, "service_logs"
    ):
        return stored_lines(spark, data_dir).select("line_id", "log_file", "message")
    return read_table(spark, data_dir, "service_logs")


def conversion_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the attempts recorded by the conversion tracker."""
    return _read_stored_or_raw(
        attempts_table(spark, data_dir), data_dir, "conversion_attempts"
    )


def photo_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the library's photo and video assets."""
    return _read_stored_or_raw(
        PhotoLibrary(spark, data_dir).assets, data_dir, "photo_assets"
    )


def _read_stored_or_raw(
    table: UpsertTable, data_dir: str, raw_table_name: str
) -> DataFrame:
    return (
        table.read()
        if _should_use_stored_table(table, data_dir, raw_table_name)
        else read_table(table.spark, data_dir, raw_table_name)
    )


def _should_use_stored_table(
    table: AppendTable | UpsertTable, data_dir: str, raw_table_name: str
) -> bool:
    return not exists(table.spark, f"{data_dir}/{raw_table_name}.parquet") and exists(
        table.spark, table.path
    )
