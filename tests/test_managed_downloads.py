"""Tests for streaming download decisions with versioned dimensions. All messages are synthetic."""

import random
from datetime import timedelta

from medialytics.cli import main
from medialytics.jobs.downloads import outbox, record_requests
from medialytics.jobs.playback import bad_messages_table
from medialytics.operators.decisions import enrich_titles
from medialytics.operators.running import with_trailing_count_as_of_arrival
from medialytics.sources.outbox import Outbox
from medialytics.streaming.managed import (
    VersionedDimensions,
    managed_decisions_table,
    start_managed_downloads,
)
from medialytics.streaming.runner import StreamSettings, read_file_stream
from tests.streams import crash_after
from tests.support import at, frame, values, webhook, write_tables

FILM = {"item_id": "film", "title": "Paper Kite", "release_year": 2025, "movie_id": 85}


def publish(
    spark, out, valid_from="2025-01-01", managed=True, threshold=1, manual_rule=None
) -> None:
    catalog_df = frame(spark, "catalog_titles", [FILM | {"manual_rule": manual_rule}])
    viewers_df = frame(
        spark,
        "viewers",
        [{"user_id": "ana", "tracked": True, "watch_threshold": threshold}],
    )
    library_df = frame(spark, "library_movies", [FILM] * managed)
    VersionedDimensions(spark, out).publish(
        enrich_titles(catalog_df, library_df), viewers_df, at(valid_from)
    )


def read_decisions(spark, out, *columns: str) -> list:
    return values(managed_decisions_table(spark, out).read(), "event_id", *columns)


def test_running_stream_uses_dimension_version_as_of_arrival_time(spark, out):
    def send_batch(*plays: dict) -> None:
        frame(spark, "playback_webhooks", plays).coalesce(1).write.mode(
            "append"
        ).parquet(f"{out}/inbox")

    publish(spark, out, managed=False)
    send_batch(webhook(1, "2024-12-31"))
    stream_df = read_file_stream(spark, f"{out}/inbox", "playback_webhooks")
    query = start_managed_downloads(
        stream_df, out, StreamSettings(timedelta(milliseconds=50))
    )
    try:
        query.processAllAvailable()
        publish(spark, out, "2025-01-02", manual_rule="never")
        publish(spark, out, "2025-01-03", threshold=5)
        late_play = webhook(3, "2025-01-01") | {"received_at": at("2025-01-03")}
        send_batch(
            webhook(2, "2025-01-02"),
            late_play,
            *(webhook(day, f"2025-01-0{day}") for day in (4, 5, 6)),
        )
        # Wait twice: the first call may return after an inbox listing that started just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_decisions(
        spark, out, "watch_count", "reason", "requested_movie_id"
    ) == [
        (1, 1, "rewatch", None),
        (2, 2, "title_never", None),
        (3, 2, "stream_only", None),
        (4, 4, "stream_only", None),
        (5, 5, "rewatch", 85),
        (6, 6, "rewatch", None),
    ]


def test_movie_is_requested_again_only_after_failure_or_eviction(spark, out, feed):
    def record_outcome(request_id: int, **outcome) -> None:
        record_requests(
            frame(
                spark,
                "download_history",
                [{"request_id": request_id, "movie_id": 85} | outcome],
            ),
            out,
        )

    publish(spark, out)
    feed(
        start_managed_downloads,
        [webhook(1, "2025-02-01"), webhook(9, "2025-02-01", "{")],
    )
    record_outcome(1, state="failed", ended_at=at("2025-02-02"))
    record_outcome(
        2,
        state="completed",
        ended_at=at("2025-02-03 12:00"),
        removed_at=at("2025-02-04 12:00"),
    )
    with crash_after(Outbox, "issue"):
        feed(
            start_managed_downloads,
            [webhook(day, f"2025-02-0{day}") for day in range(1, 7)],
        )
    feed(start_managed_downloads, [])
    assert read_decisions(spark, out, "requested_movie_id") == [
        (1, 85),
        (2, None),
        (3, 85),
        (4, None),
        (5, 85),
        (6, None),
    ]
    requests = values(outbox(spark, out).requests(), "event_id", "cause", "attempt")
    assert requests == [(1, "first", 1), (3, "retry", 2), (5, "evicted", 3)]
    assert values(bad_messages_table(spark, out).read(), "event_id") == [9]


def test_cli_publishes_dimensions_and_applies_them_to_decisions(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "raw", catalog_titles=[FILM | {"manual_rule": "never"}]
    )
    frame(spark, "playback_webhooks", [webhook(1, "2025-01-01")]).write.parquet(
        f"{tmp_path}/inbox"
    )
    main(["publish-facts", "--data", data_dir, "--out", out])
    main(["watch", "managed-downloads", f"{tmp_path}/inbox", "--out", out])
    assert read_decisions(spark, out, "reason") == [(1, "title_never")]


def test_trailing_count_as_of_arrival_matches_brute_force_for_out_of_order_rows(spark):
    rng, window = random.Random(0), timedelta(days=5)
    rows = [
        {
            "id": n,
            "key": key,
            "ts": at("2025-01-01") + timedelta(rng.randrange(20)),
            "arrival": rng.randrange(70),
        }
        for n, key in enumerate(
            [None] * 9 + ["hot"] * 400 + [str(n) for n in range(9) for _ in range(n)]
        )
    ]
    events_df = frame(spark, "id int, key string, ts timestamp, arrival int", rows)
    batch_df = events_df.filter("arrival > 5")
    history_df = events_df.filter("arrival <= 5")
    counts_df = with_trailing_count_as_of_arrival(
        batch_df, history_df, ["key"], "ts", "arrival", window, "n"
    )

    def compute_expected_count(row: dict) -> int:
        arrived = (
            other
            for other in rows
            if other["key"] == row["key"] and other["arrival"] <= row["arrival"]
        )
        return sum(row["ts"] - window <= other["ts"] <= row["ts"] for other in arrived)

    assert values(counts_df, "id", "n") == [
        (row["id"], compute_expected_count(row)) for row in rows if row["arrival"] > 5
    ]
