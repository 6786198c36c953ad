"""Spark session settings. These affect performance and memory usage, but never results."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Several copies of each Arrow batch sent to Python are held off-heap, so cap batches at about a tenth of the default size.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6000000"}

RECOMMENDED_SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE uses sizes measured at runtime, so this threshold can safely exceed the one based on estimates.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Unlike the default INT96, this type has the min/max statistics needed for row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_BROADCAST_LIMITS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)
_SMALL_BROADCAST_BYTES = 1 << 20

# These only take effect when the application starts.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` and the cluster configuration override the recommended settings."""
    builder = SparkSession.builder.appName("medialytics").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings that are not already set. Intended for entry points, as the changes persist for the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_broadcasts(job: Callable) -> Callable:
    """Cap the broadcast join thresholds at 1 MB for a job that takes a DataFrame, keeping any lower session value.

    The driver collects broadcast tables separately for each join, so a shuffle is preferable when a job joins growing
    tables dozens of times per batch. Small batches are still broadcast, which avoids shuffling the stored tables.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        spark = next(
            arg.sparkSession
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame)
        )
        default_threshold = spark.conf.get(_BROADCAST_LIMITS[0])
        session_thresholds = {
            name: _parse_byte_size(spark.conf.get(name, None) or default_threshold)
            for name in _BROADCAST_LIMITS
        }
        with session_settings(
            spark,
            {
                name: str(min(threshold, _SMALL_BROADCAST_BYTES))
                for name, threshold in session_thresholds.items()
            },
        ):
            return job(*args, **kwargs)

    return wrapper


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64m``, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
