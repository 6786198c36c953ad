"""Helpers for building test tables and comparing results."""

import io
import json
import math
import warnings
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medialytics.sources.tables import SCHEMAS

JPEG_TEMPLATE = b"\xff\xd8\xff\xe0%b\xff\xd9"

# Disable automatic broadcast joins so that small tables use the same join strategies as large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a raw table name or a DDL string; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows: Iterable[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sorted(row))
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and isinstance(expected_row.get(name), float)
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12)
        }
        assert (
            actual_row | within_tolerance == expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Iterable) -> list:
    def normalize(value):
        return (
            repr(value)
            if isinstance(value, list | dict)
            else round(value, 6) if isinstance(value, float) else value
        )

    return [(value is not None, normalize(value)) for value in row]


def message(
    event="PlaybackStop",
    user="ana",
    item="film",
    position=100,
    runtime=100,
    client_ip="192.168.1.10",
) -> dict:
    """Build a synthetic webhook payload, defaulting to a completed playback."""
    return {
        "Event": event,
        "User": {"Name": user, "Id": user},
        "UserId": user,
        "ItemId": item,
        "Item": {"RunTimeTicks": runtime},
        "PlaybackInfo": {"PositionTicks": position, "PlayMethod": "DirectPlay"},
        "Session": {"RemoteEndPoint": client_ip, "Client": "Web", "DeviceName": "tv"},
    }


def webhook(
    event_id: int, ts: str | datetime, payload: str | None = None, **fields
) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    return {
        "event_id": event_id,
        "ts": ts,
        "received_at": ts,
        "payload": payload or json.dumps(message(**fields)),
    }


def make_zip(
    members: Iterable[tuple[str, bytes]],
    modified_at=(2024, 5, 6, 7, 8, 10),
    compression=zipfile.ZIP_STORED,
) -> bytes:
    """Build an in-memory ZIP archive, allowing duplicate member names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name, modified_at), content, compression)
    return buffer.getvalue()


def write_files(root: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def count_stored_rows(folder: str) -> int:
    """Count the rows in all Parquet files under a directory, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that reading any of them inside the context fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"not to be read")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for left, right in edges:
        left_component = components.setdefault(left, {left})
        right_component = components.setdefault(right, {right})
        if left_component is not right_component:
            left_component |= right_component
            components.update(dict.fromkeys(right_component, left_component))
    return {node: min(component) for node, component in components.items()}
