"""Tests that incremental refreshes read only affected data and match a full rebuild. All messages are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from medialytics.jobs.dashboard import _MetricsStore
from medialytics.jobs.playback import events_table, store_webhooks
from medialytics.jobs.viewer_dashboard import profiles_table
from medialytics.plans import sql
from tests.support import (
    at,
    frame,
    run_sql,
    unreadable,
    values,
    webhook,
    write_tables,
)

TITLES = [
    {"item_id": "film", "size_bytes": 10, "genres": ["Drama"]},
    {"item_id": "other", "size_bytes": 30},
]
VIEWERS = [{"user_id": "ana", "tracked": True}, {"user_id": "bo", "tracked": True}]
HISTORY = [
    webhook(1, "2024-01-01", user="bo", item="other"),
    webhook(2, "2024-01-02", user="bo", item="other"),
    webhook(3, "2025-04-01"),
    webhook(4, "2025-04-01 00:00:01"),
    webhook(5, "2025-04-02", item="other"),
    webhook(6, "2025-04-03", item="other"),
    webhook(7, "2025-11-01"),
]
# Exactly one rewatch window before the third play.
LATE_WEBHOOK = webhook(8, "2025-01-01")


def make_dimension_dfs(spark, titles=TITLES, viewers=VIEWERS) -> tuple:
    return frame(spark, "catalog_titles", titles), frame(spark, "viewers", viewers)


def recompute_with_sql(
    tmp_path: Path,
    query_name: str,
    webhooks: list[dict],
    titles=TITLES,
    viewers=VIEWERS,
) -> list[dict]:
    data_dir = write_tables(
        tmp_path / "all",
        playback_webhooks=webhooks,
        catalog_titles=titles,
        viewers=viewers,
    )
    return run_sql(data_dir, sql.build_statement(query_name)).to_pylist()


def find_distant_day_files(out: str) -> list[Path]:
    files = [
        path
        for month in ("2024-01", "2025-11")
        for path in Path(out).glob(f"**/day={month}*/**/part-*")
    ]
    assert len(files) >= 6
    return files


def test_loaded_day_partitions_are_discovered_without_reading_rows(spark, out):
    events = events_table(spark, out)
    store_webhooks(frame(spark, "playback_webhooks", HISTORY), out)
    file_sizes = {
        path: path.stat().st_size for path in Path(events.path).glob("*/part-*")
    }
    with unreadable(file_sizes):
        # Corrupt the files but preserve their sizes, which are cached in the file listing.
        for path, size in file_sizes.items():
            path.write_bytes(bytes(size))
        reopened_df = _MetricsStore(
            profiles_table(spark, out), out, rebuild=False
        ).reopen("events", events, "ts")
    assert values(reopened_df, "event_id") == [row["event_id"] for row in HISTORY]
