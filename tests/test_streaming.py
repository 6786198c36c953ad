"""Tests for streaming jobs with late data, redeliveries, restarts and mid-batch crashes."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from medialytics.jobs.downloads import outbox
from medialytics.jobs.playback import bad_messages_table
from medialytics.operators import dns
from medialytics.operators.decisions import enrich_titles
from medialytics.sources.outbox import Outbox
from medialytics.sources.store import UpsertTable
from medialytics.streaming import conversion, downloads, monitoring, playback, sessions
from tests.streams import crash_after
from tests.support import at, frame, count_stored_rows, values, webhook


@pytest.fixture
def start_downloads(spark):
    film = {"item_id": "film", "title": "Paper Kite", "release_year": 2025}
    titles = enrich_titles(
        frame(spark, "catalog_titles", [film]),
        frame(spark, "library_movies", [film | {"movie_id": 85}]),
    )
    viewers = frame(spark, "viewers", [{"user_id": "ana", "tracked": True}])
    return partial(downloads.start_downloads, titles=titles, viewers=viewers)


def test_late_play_updates_later_decisions_and_requests_movie_once(
    spark, out, feed, start_downloads
):
    feed(
        start_downloads,
        [
            webhook(1, "2025-01-01"),
            webhook(2, "2025-06-01"),
            webhook(9, "2025-06-01", "{"),
        ],
    )
    assert outbox(spark, out).requests().isEmpty()
    with crash_after(Outbox, "issue"):
        feed(
            start_downloads,
            [
                webhook(3, "2025-03-15"),
                webhook(2, "2025-06-01"),
                webhook(9, "2025-06-01", "{"),
            ],
        )
    feed(
        start_downloads,
        [webhook(4, "2025-06-02"), webhook(5, "2025-06-02", event="PlaybackStart")],
    )

    decisions = downloads.decisions_table(spark, out).read()
    assert values(decisions, "event_id", "watch_count", "download") == [
        (1, 1, False),
        (2, 2, True),
        (3, 2, True),
        (4, 3, True),
    ]
    assert values(outbox(spark, out).requests(), "movie_id", "event_id") == [(85, 3)]
    assert values(bad_messages_table(spark, out).read(), "event_id") == [9]
    timings = values(
        downloads.timings_table(spark, out).read(),
        "batch_id",
        "elapsed_ms",
        "on_target",
    )
    assert [batch_id for batch_id, *_ in timings] == [0, 1, 2]
    assert all(on_target == (elapsed_ms < 5000) for _, elapsed_ms, on_target in timings)


def test_late_event_merges_two_sessions_exactly_once(spark, out, feed):
    def read_sessions() -> list:
        return values(
            sessions.sessions_table(spark, out).read(),
            "started_at",
            "events",
            "completed",
        )

    first_batch = [
        webhook(1, "2025-01-01 10:00", position=1),
        webhook(2, "2025-01-01 11:00"),
        webhook(3, "2025-09-01"),
    ]
    feed(sessions.start_sessions, first_batch)
    assert len(read_sessions()) == 3
    with crash_after(UpsertTable, "upsert"):
        feed(
            sessions.start_sessions,
            [
                webhook(4, "2025-01-01 10:30", position=2),
                webhook(5, "2025-01-01 11:30:00.000001"),
                *first_batch,
            ],
        )
    feed(sessions.start_sessions, [])
    assert read_sessions() == [
        (at("2025-01-01 10:00"), 3, True),
        (at("2025-01-01 11:30:00.000001"), 1, True),
        (at("2025-09-01"), 1, True),
    ]


def test_late_event_is_counted_without_overwriting_newer_state(spark, out, feed):
    latest_event = webhook(1, "2025-06-01", event="PlaybackProgress", position=None)
    feed(playback.start_watch_state, [latest_event])
    with crash_after(UpsertTable, "upsert"):
        feed(playback.start_watch_state, [webhook(2, "2025-01-01"), latest_event])
    feed(playback.start_watch_state, [webhook(2, "2025-01-01")])
    state = playback.watch_state_table(spark, out).read()
    assert values(state, "play_count", "last_event", "position_ticks") == [
        (1, "PlaybackProgress", None)
    ]


def test_throttle_keeps_earliest_event_per_window_even_if_it_arrives_late(
    spark, out, feed
):
    feed(
        playback.start_throttle,
        [webhook(1, "2025-01-01 12:00:30"), webhook(3, "2025-09-01")],
    )
    feed(
        playback.start_throttle,
        [webhook(1, "2025-01-01 12:00:30"), webhook(2, "2025-01-01 12:00:10")],
    )
    assert values(
        playback.throttled_events_table(spark, out).read(), "event_id", "suppressed"
    ) == [(2, 1), (3, 0)]


@pytest.mark.parametrize("name", ["decisions", "sessions"])
def test_single_event_reads_only_bucket_for_its_user_and_title(
    spark, out, feed, start_downloads, name
):
    start_stream, table, count_column = {
        "decisions": (
            start_downloads,
            downloads.decisions_table(spark, out),
            "watch_count",
        ),
        "sessions": (
            sessions.start_sessions,
            sessions.sessions_table(spark, out),
            "events",
        ),
    }[name]
    feed(
        start_stream,
        [
            webhook(n, "2025-01-01", user=f"user{n}" if n > 1 else "ana")
            for n in range(60)
        ],
    )
    [slot] = values(
        frame(spark, "watch_lookups", [{"user_id": "ana", "item_id": "film"}]).select(
            table.slot()
        ),
        "*",
    )
    files = Path(table.path).rglob("*.parquet")
    other_bucket_files = [
        path
        for path in files
        if slot not in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert len(other_bucket_files) > 10
    # These files are corrupted on purpose: reading any of them would fail the batch.
    for path in [*other_bucket_files, *Path(out).glob("outbox/*.json")]:
        path.write_bytes(b"not to be read")
    feed(start_stream, [webhook(99, "2025-01-01 00:01")])
    assert (
        max(
            values(
                table.read(table.in_slots([slot])).filter("user_id = 'ana'"),
                count_column,
            )
        )
        == 3
    )


def test_file_is_queued_once_despite_repeated_notifications(spark, out, feed):
    def make_notifications(*entries: tuple[int, str]) -> list[dict]:
        return [
            {"conversion_id": entry_id, "file_path": path, "container": "mp4"}
            for entry_id, path in entries
        ]

    feed(
        conversion.start_import_planning,
        make_notifications((2, "a"), (1, "a")),
        "conversion_attempts",
    )
    feed(
        conversion.start_import_planning,
        make_notifications((1, "a"), (3, "a"), (4, "b")),
        "conversion_attempts",
    )
    queue = conversion.work_queue_table(spark, out)
    assert values(queue.read(), "file_path", "conversion_id", "plan") == [
        ("a", 1, "skip_mp4"),
        ("b", 4, "skip_mp4"),
    ]
    assert count_stored_rows(queue.path) == 2


def test_replayed_dns_batch_is_counted_once(spark, out, feed):
    allow_all = [
        {"rule_file": "ranges.conf", "line_no": 1, "rule_text": "0.0.0.0/0 allow"}
    ]
    start_stream = partial(
        monitoring.start_verdict_rates,
        rules=dns.compile_rules(frame(spark, "network_rules", allow_all)),
    )

    def make_dns_queries(*query_ids: int) -> list[dict]:
        return [
            {
                "query_id": n,
                "ts": at("2025-12-01 10:59"),
                "client_ip": "10.0.0.1",
                "qname": "a.test",
            }
            for n in query_ids
        ]

    feed(start_stream, make_dns_queries(1, 2), "dns_queries")
    with crash_after(UpsertTable, "upsert"):
        feed(start_stream, make_dns_queries(2, 3), "dns_queries")
    feed(start_stream, make_dns_queries(3, 4), "dns_queries")
    counts = monitoring.verdict_rates_table(spark, out).read()
    assert values(counts, *counts.columns) == [(at("2025-12-01 10:00"), "forwarded", 4)]
