"""Tests for the CLI, run in-process with the test Spark session."""

import json

import pytest

from medialytics.cli import main
from medialytics.plans.index import get_all_queries
from medialytics.streaming.monitoring import decision_rates_table
from tests import odd_tables
from tests.support import values, webhook, write_files, write_tables, make_zip


@pytest.fixture
def cli(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout lines."""

    def run(*args: str) -> list[str]:
        main(args)
        return capsys.readouterr().out.splitlines()

    return run


def test_list_prints_all_queries_with_descriptions(cli):
    listed_queries = {line.split()[0] for line in cli("list") if len(line.split()) > 3}
    assert listed_queries == set(get_all_queries())


def test_run_passes_policy_options_to_query(spark, cli, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        playback_webhooks=[webhook(1, "2025-01-01", position=50)],
        viewers=[{"user_id": "ana", "tracked": True}],
    )
    cli(
        "run",
        "smart_download_decisions",
        "--data",
        data_dir,
        "--save",
        out,
        "--watch-threshold",
        "1",
        "--completion-pct",
        "50",
    )
    assert values(spark.read.parquet(out), "reason") == ["rewatch"]


def test_run_rejects_unsupported_query_option(cli, datasets):
    with pytest.raises(SystemExit, match="missing_media has no use for: limit"):
        cli("run", "missing_media", "--data", datasets["empty"], "--limit", "3")


def test_conversions_prints_summary_report(cli, datasets):
    heading, summary = cli("conversions", "summary", "--data", datasets["empty"])
    assert (heading, summary.split(maxsplit=1)) == (
        "All conversions",
        ["all", "0 files, 0 succeeded, 0 failed"],
    )


def test_ingestion_commands_process_raw_file_directories(cli, tmp_path, out):
    files = {
        "zips/ana/mail/a.zip": make_zip([("a.jpg", b"x"), ("b.jpg", b"x")]),
        "photos/_a.jpg": "x",
        "logs/webhook_server.log": "Received playback event",
        "rules/block/a.txt": "||ads.test^",
        "responses/items/a.json": '{"Id":\n"a"}',
        "responses/user_items/none.json": "",
        "responses/movies/a.json": "[]",
    }
    root = write_files(tmp_path, files)
    assert cli("import-photos", f"{root}/zips", "--out", out, "--dry-run") == [
        "duplicate_in_batch: 1",
        "upload: 1",
    ]
    assert cli("index-folder", f"{root}/photos", "--out", out) == ["indexed: 1"]
    assert cli("ingest-logs", f"{root}/logs", "--out", out) == ["received: 1"]
    assert cli("load-blocklists", f"{root}/rules", "--out", out) == ["block/a.txt: 1"]
    assert cli("load-catalog", f"{root}/responses", "--out", out, "--whole-files") == [
        "item: 1"
    ]


def test_restore_accepts_printed_snapshot_name(spark, cli, datasets, out):
    (snapshot_name,) = cli(
        "snapshot", "viewers", "--data", datasets["odd"], "--out", f"{out}/snapshots"
    )
    cli("restore", f"{out}/snapshots", snapshot_name, "--save", f"{out}/restored")
    assert values(spark.read.parquet(f"{out}/restored"), "user_id") == sorted(
        odd_tables.USERS
    )


def test_watch_processes_json_file_stream(spark, cli, tmp_path, out):
    log_record = {
        "line_id": 1,
        "log_file": "smart_download.log",
        "message": "2025-10-01 10:00:00 DOWNLOAD TRIGGERED",
    }
    cli(
        "watch",
        "decision-rates",
        write_files(tmp_path / "inbox", {"1.json": json.dumps(log_record)}),
        "--out",
        out,
        "--format",
        "json",
    )
    assert values(decision_rates_table(spark, out).read(), "triggered", "rejected") == [
        (1, 0)
    ]
