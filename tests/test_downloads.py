"""Tests for the download policy, from webhook ingestion to download commands and eviction."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from medialytics.jobs import downloads as jobs
from medialytics.operators import catalog
from medialytics.plans.downloads import queries
from medialytics.policy import DEFAULT_POLICY
from medialytics.sources.outbox import Outbox
from medialytics.sources.store import UpsertTable, read_published
from tests.support import at, frame, collect_records, values, webhook, write_tables

VIEWERS = [{"user_id": "ana", "tracked": True}, {"user_id": "guest", "tracked": False}]
FILM = {
    "item_id": "film",
    "title": "Paper Kite",
    "item_type": "Movie",
    "release_year": 2025,
    "rating": 7.8,
}
CLOUD_MOVIE = {
    "movie_id": 85,
    "title": "paper kite ",
    "release_year": 2025,
    "folder": "/data/symlinks/kite",
    "has_file": True,
}
TWO_PLAYS = [
    webhook(1, "2025-11-10 20:15:00"),
    webhook(2, "2025-11-15 10:30:00", position=93),
]


def commands(outbox_dir: Path) -> list[tuple]:
    lines = [
        line
        for path in outbox_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    return sorted(
        (command["name"], command["movieIds"]) for command in map(json.loads, lines)
    )


def test_rewatch_issues_exactly_one_command(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        playback_webhooks=TWO_PLAYS,
        catalog_titles=[FILM],
        viewers=VIEWERS,
        library_movies=[CLOUD_MOVIE],
    )
    assert values(queries.retention_tiers(spark, data_dir), "event_id", "tier") == [
        (1, 3),
        (2, 2),
    ]
    for _ in range(2):
        requests_df = queries.issue_download_commands(spark, data_dir, out)
    assert values(requests_df, "movie_id", "event_id", "reason") == [(85, 2, "rewatch")]
    assert commands(Path(out, "outbox")) == [("MoviesSearch", [85])]
    assert read_published(spark, f"{out}/unmanaged_titles").isEmpty()


def test_rules_apply_in_priority_order_and_respect_policy(spark, tmp_path):
    titles = [
        {"item_id": "all three", "rating": 8.5, "genres": ["Silent", "Family"]},
        {"item_id": "rare and family", "rating": 8.4, "genres": ["Silent", "Family"]},
        {"item_id": "best", "rating": 9.0},
        FILM,
    ]
    plays = [
        webhook(10 + i, "2025-01-01", user="guest", item=title["item_id"])
        for i, title in enumerate(titles + [FILM])
    ]
    data_dir = write_tables(
        tmp_path,
        playback_webhooks=TWO_PLAYS + plays,
        catalog_titles=titles,
        viewers=VIEWERS,
    )

    def collect_decisions(policy, column="reason") -> list[str]:
        return [
            value
            for _, value in values(
                queries.smart_download_decisions(spark, data_dir, policy=policy),
                "event_id",
                column,
            )
        ]

    assert collect_decisions(DEFAULT_POLICY) == [
        "stream_only",
        "rewatch",
        "classic",
        "rare",
        "classic",
        "stream_only",
        "stream_only",
    ]
    strict_policy = replace(
        DEFAULT_POLICY,
        classic_rating=9.0,
        rare_enabled=False,
        rewatch_window=timedelta(days=4),
    )
    assert collect_decisions(strict_policy, "message")[1:5] == [
        "One-time watch",
        "Family/kids content",
        "Family/kids content",
        "IMDb ≥9.0 (classic)",
    ]


def test_flag_rare_content_at_threshold_boundaries(spark):
    def make_seeder_checks(*seeders: int | None) -> dict:
        return {
            "seeder_checks": [
                {"checked_at": at(f"2025-01-0{day}"), "seeders": n}
                for day, n in enumerate(seeders, 1)
            ]
        }

    rare = [
        {"title": "A DIRECTOR'S CUT"},
        {"release_year": 1989, "lang": "ta"},
        {"rating": 8.0, "votes": 49_999},
    ]
    rare += [{"genres": [None, "World Cinema"]}, make_seeder_checks(50, 9, None)]
    common = [
        {},
        {"release_year": 1990, "lang": "ta"},
        {"release_year": 1989, "lang": " EN"},
        {"release_year": 1989},
    ]
    common += [
        {"rating": 8.0, "votes": 50_000},
        {"rating": 7.9, "votes": 10},
        {"genres": [None, "silent"]},
        make_seeder_checks(1, 10),
    ]
    titles = [title | {"item_id": f"{i:02}"} for i, title in enumerate(rare + common)]
    flagged = values(
        catalog.flag_rare_content(frame(spark, "catalog_titles", titles)),
        "item_id",
        "is_rare",
    )
    assert [is_rare for _, is_rare in flagged] == [True] * len(rare) + [False] * len(
        common
    )


def test_storage_savings_is_70_percent_when_30_of_100_titles_are_retained(
    spark, tmp_path
):
    titles = [
        {"item_id": str(n), "rating": 9.0 if n < 30 else 6.0, "size_bytes": 15 * 10**9}
        for n in range(100)
    ]
    plays = [
        webhook(n, "2025-01-01", user="guest", item=str(n % 100)) for n in range(150)
    ]
    savings_df = queries.storage_savings(
        spark, write_tables(tmp_path, playback_webhooks=plays, catalog_titles=titles)
    )
    assert values(savings_df, *savings_df.columns) == [
        (100, 30, 1500 * 10**9, 450 * 10**9, 70.0)
    ]


def test_outbox_batches_sorted_movie_ids_by_range_without_duplicates(spark, out):
    def make_requests_df(*movie_ids: int):
        schema = (
            "movie_id bigint, event_id bigint, requested_at timestamp, reason string"
        )
        return frame(spark, schema, [{"movie_id": movie_id} for movie_id in movie_ids])

    outbox = Outbox(spark, out, movies_per_command=10)
    outbox.issue(make_requests_df(9, 10, 2))
    outbox.issue(make_requests_df(2, 3))
    assert [ids for _, ids in commands(Path(out))] == [[2, 9], [3], [10]]
    assert len(set(values(outbox.commands(), "id"))) == 3


def test_eviction_is_persisted_and_idempotent(spark, tmp_path, out):
    now = at("2026-01-01")

    def make_movie(movie_id: int, title: str, age_days: float) -> dict:
        defaults = {
            "folder": "/data/media/x",
            "has_file": True,
            "size_bytes": 5,
            "release_year": 2025,
        }
        return defaults | {
            "movie_id": movie_id,
            "title": title,
            "imported_at": now - timedelta(days=age_days),
        }

    play = {"played_at": now - timedelta(days=3), "percent_watched": 90.0}
    data_dir = write_tables(
        tmp_path,
        library_movies=[
            make_movie(1, "Idle", 181.5),
            make_movie(2, "Idle", 180),
            make_movie(3, "Classic", 900),
            make_movie(4, "Paper Kite", 900),
        ],
        catalog_titles=[
            FILM,
            {
                "item_id": "classic",
                "title": "Classic",
                "release_year": 2025,
                "rating": 8.5,
            },
        ],
        watch_lookups=[
            {
                "lookup_id": 1,
                "user_id": "guest",
                "item_id": "film",
                "fetched_at": now,
                "plays": [play],
            }
        ],
    )
    assert values(
        queries.evict_idle_movies(spark, data_dir, out), "movie_id", "idle_days"
    ) == [(1, 181)]
    assert collect_records(read_published(spark, f"{out}/freed_space", "json")) == [
        {"bytes": 5, "movies": 1}
    ]
    assert queries.evict_idle_movies(spark, data_dir, out).isEmpty()
    assert values(jobs.library_table(spark, out).read(), "movie_id", "has_file") == [
        (1, False),
        (2, True),
        (3, True),
        (4, True),
    ]

    # Movie 1 is reimported, and movie 2 is removed from the library just before it would be evicted.
    updated_data_dir = write_tables(
        tmp_path / "later", library_movies=[make_movie(1, "Idle", 0)]
    )
    assert queries.evict_idle_movies(
        spark, updated_data_dir, out, now + timedelta(days=9)
    ).isEmpty()
    assert values(jobs.library_table(spark, out).read(), "movie_id", "has_file") == [
        (1, True)
    ]


def test_movie_is_requested_again_after_failure_and_eviction(
    spark, tmp_path, out, monkeypatch
):
    banned_title = FILM | {
        "item_id": "banned",
        "title": "Banned",
        "rating": 9.0,
        "manual_rule": "never",
    }
    plays = [*TWO_PLAYS, webhook(9, "2025-11-01", item="banned")]
    requests_table = jobs.requests_table(spark, out)

    def run_job(*new_plays: dict) -> list[tuple]:
        plays.extend(new_plays)
        library = [CLOUD_MOVIE, CLOUD_MOVIE | {"movie_id": 86, "title": "Banned"}]
        data_dir = write_tables(
            tmp_path,
            playback_webhooks=plays,
            catalog_titles=[FILM, banned_title],
            viewers=VIEWERS,
            library_movies=library,
        )
        return values(
            queries.manage_download_requests(spark, data_dir, out),
            "movie_id",
            "event_id",
            "cause",
            "attempt",
        )

    def record_outcome(state: str, **timestamps: str) -> None:
        outcome = {"state": F.lit(state)} | {
            column: F.lit(at(ts)) for column, ts in timestamps.items()
        }
        jobs.record_requests(
            requests_table.read().filter("state = 'queued'").withColumns(outcome), out
        )

    # Simulate a first run that issues the command but does not persist the request.
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "upsert", lambda *_, **__: None)
        assert run_job() == [(85, 2, "first", 1)]
    assert run_job(webhook(3, "2025-11-20")) == [(85, 2, "first", 1)]
    record_outcome("failed", ended_at="2025-11-20")
    assert run_job(webhook(4, "2025-11-21"), webhook(5, "2025-12-01")) == [
        (85, 4, "retry", 2)
    ]
    record_outcome("completed", ended_at="2025-11-22", removed_at="2025-12-01")
    assert run_job(webhook(6, "2025-12-02")) == [(85, 6, "evicted", 3)]
    assert values(requests_table.read(), "state") == ["completed", "failed", "queued"]
    assert commands(Path(out, "outbox")) == [("MoviesSearch", [85])] * 3
