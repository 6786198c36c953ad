"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from medialytics.plans.index import get_all_queries
from medialytics.session import session_settings
from tests.support import NO_BROADCAST_CONF, get_executed_plan

QUERIES = get_all_queries()
LARGE_TABLE_CONF = {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture
def plan_of(spark, datasets, monkeypatch):
    """Return a function that captures the plans of a query and its intermediate writes, with auto-broadcast disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def get_plan(name: str) -> str:
        with session_settings(spark, LARGE_TABLE_CONF):
            plans.append(get_executed_plan(QUERIES[name](spark, datasets["sf0.001"])))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return get_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "threshold_what_if",
        "audit_history_sync",
        "seeders_at_play_time",
        "dns_client_stats",
        "visible_assets",
    ],
)
def test_range_and_suffix_matches_use_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_of(name))


@pytest.mark.parametrize("name", ["import_photo_exports", "generate_thumbnails"])
def test_media_bytes_are_not_shuffled(spark, datasets, monkeypatch, name):
    shuffle_inputs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        shuffle_inputs.extend(re.findall(r"\) Exchange\nInput (.*)", plan))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with session_settings(spark, LARGE_TABLE_CONF):
        QUERIES[name](spark, datasets["sf0.001"])
    # When shuffled with an archive member's `kind` column, `content` only holds sidecar data.
    assert shuffle_inputs and not [
        cols
        for cols in shuffle_inputs
        if "zip_bytes" in cols or "content" in cols and "kind" not in cols
    ]


def test_decision_query_scans_and_parses_webhooks_once(plan_of):
    plan = plan_of("decisions_with_overrides")
    assert (
        len(find_file_scans(plan, "playback_webhooks")) == plan.count("parseJson") == 1
    )


def test_rolling_window_over_plays_is_partitioned_by_slice(plan_of):
    windows = re.findall(r"Window \[.*", plan_of("rolling_watch_count"))
    plays_partition_keys, totals_partition_keys = (
        re.search(r"\], \[(user_id.*?)\], \[", window)[1] for window in windows
    )
    assert "_slice" in plays_partition_keys and "_slice" not in totals_partition_keys


@pytest.mark.parametrize(
    "name, table, pushed",
    [
        (
            "union_cloud_listings",
            "file_listings",
            "StringStartsWith(file_path,/remote/magnets/)",
        ),
        ("filter_assets", "photo_assets", "GreaterThanOrEqual(taken_at"),
        ("browse_catalog", "catalog_titles", "EqualTo(item_type,Movie)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, table, pushed):
    (scan,) = find_file_scans(plan_of(name), table)
    assert pushed in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize("name", ["asset_timeline", "object_search", "visible_assets"])
def test_embedding_column_is_pruned_when_unused(plan_of, name):
    (scan,) = find_file_scans(plan_of(name), "photo_assets")
    assert "embedding" not in scan
