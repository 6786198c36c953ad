"""End-to-end tests from ingestion through stored tables to reports. All messages and responses are synthetic."""

import json

import pytest

from medialytics.cli import main
from medialytics.plans.index import get_all_queries
from tests.support import at, count_stored_rows, values, write_files

QUERIES = get_all_queries()


def test_load_history_is_idempotent_and_output_is_queryable(
    spark, tmp_path, out, capsys
):
    play = {"timestamp": "2025-06-02T10:30:00.25Z", "percentWatched": 95}
    envelope = {
        "lookup_id": 1,
        "user_id": "ana",
        "item_id": "film",
        "fetched_at": "2025-06-03T00:00:00Z",
    }
    responses = [envelope | {"plays": [play, None, play]}, envelope | {"lookup_id": 2}]
    input_dir = write_files(
        tmp_path / "in",
        {"a.json": "\n".join(map(json.dumps, responses * 2)), "cut.json": "{"},
    )
    for _ in range(2):
        main(["load-history", input_dir, "--out", out])
        assert capsys.readouterr().out.splitlines() == [
            "empty: 1",
            "kept: 1",
            "superseded: 1",
            "undated: 1",
        ]
        assert count_stored_rows(out) == 3
    assert values(QUERIES["watch_counts"](spark, out), "last_watched_at") == [
        at("2025-06-02 10:30:00.25")
    ]
