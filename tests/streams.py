"""Helpers for supplying input to streaming jobs and injecting failures."""

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from medialytics.streaming.runner import read_file_stream
from tests.support import make_arrow_table


def deliver(
    spark: SparkSession,
    out: str,
    start: Callable,
    rows: list[dict],
    table: str = "playback_webhooks",
) -> StreamingQuery:
    """Write rows to the input directory, start the query from its checkpoint and wait for it to finish."""
    input_dir = Path(out, "inbox")
    input_dir.mkdir(parents=True, exist_ok=True)
    if rows:
        pq.write_table(
            make_arrow_table(table, rows), input_dir / f"{uuid.uuid4().hex}.parquet"
        )
    query = start(read_file_stream(spark, str(input_dir), table), out)
    query.awaitTermination()
    return query


@contextmanager
def crash_after(owner: type, method: str, surfaces_as: type = StreamingQueryException):
    """Patch a method to raise after it completes, simulating a crash before the job commits its progress."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(surfaces_as):
        patch.setattr(owner, method, call_then_raise)
        yield
