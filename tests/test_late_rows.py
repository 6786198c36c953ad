"""Tests for streaming state expiry and late-arriving rows. All messages and log lines are synthetic."""

import os
import random
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from medialytics.operators.decisions import enrich_titles
from medialytics.plans import sql
from medialytics.sources.store import AppendTable
from medialytics.streaming import downloads, monitoring, playback
from tests.streams import crash_after
from tests.support import (
    at,
    frame,
    unreadable,
    values,
    webhook,
)


def make_starts_around_midnight(day_offset: int, event_indices: range) -> list[dict]:
    """Build repeated PlaybackStart events on both sides of midnight to simulate a stuck player."""
    midnight = at("2025-06-01") + timedelta(days=day_offset)
    timestamps = {
        i: midnight + timedelta(seconds=random.Random(i).randint(-100, 100))
        for i in event_indices
    }
    return [
        webhook(1000 * day_offset + i, ts, event="PlaybackStart")
        for i, ts in timestamps.items()
    ]


def test_journal_is_read_only_for_late_lines_and_pruned_to_nearby_days(
    spark, out, feed
):
    days = ["1960-01-01", "2025-01-10", "2025-02-10", "2025-03-10"]

    def send_batch(*lines: tuple[int, str]) -> None:
        messages = [
            (line_id, f"{day} 10:30:00 INFO DOWNLOAD TRIGGERED")
            for line_id, day in lines
        ]
        rows = [
            {"line_id": line_id, "log_file": "smart_download.log", "message": text}
            for line_id, text in messages
        ]
        feed(monitoring.start_decision_rates, rows, "service_logs")

    send_batch(*enumerate(days))
    with unreadable(Path(out).glob("journal/*/*.parquet")):
        send_batch((3, days[3]), (4, days[3]))
    with unreadable(Path(out).glob("journal/day=2025-0[23]*/*.parquet")):
        with crash_after(AppendTable, "append"):
            send_batch((1, days[1]), (5, days[1]), (0, days[0]))
        send_batch()
    hourly_counts = values(
        monitoring.decision_rates_table(spark, out).read(), "hour_start", "triggered"
    )
    assert hourly_counts == [
        (at(f"{day} 10:00"), count) for day, count in zip(days, (1, 2, 1, 2))
    ]


def test_batch_replayed_after_state_expiry_is_counted_once(spark, out, feed):
    feed(playback.start_watch_state, [webhook(1, "2025-01-01")])
    with crash_after(AppendTable, "append"):
        feed(
            playback.start_watch_state,
            [
                webhook(n, day)
                for n, day in enumerate(["2025-01-01"] * 3 + ["2025-09-01"])
            ],
        )
    feed(playback.start_watch_state, [webhook(2, "2025-01-01")])
    assert values(playback.watch_state_table(spark, out).read(), "play_count") == [4]


def test_large_batch_prunes_history_partitions_outside_rewatch_window(spark, out, feed):
    titles_df = enrich_titles(
        frame(spark, "catalog_titles"), frame(spark, "library_movies")
    )
    start_stream = partial(
        downloads.start_downloads, titles=titles_df, viewers=frame(spark, "viewers")
    )

    def make_plays_for_all_users(days_ago: int) -> list[dict]:
        played_at = at("2025-12-01") - timedelta(days_ago)
        return [
            webhook(days_ago * 1000 + user, played_at, user=str(user))
            for user in range(1000)
        ]

    feed(
        start_stream,
        [
            play
            for days_ago in (1800, 700, 130, 91, 90)
            for play in make_plays_for_all_users(days_ago)
        ],
    )
    old_files = [
        path
        for path in Path(out).glob("decisions/*/*/*/*.parquet")
        if path.parts[-3] < "day=2025-08-01"
    ]
    assert len(old_files) == 3 * 16
    with unreadable(old_files):
        feed(start_stream, make_plays_for_all_users(0))
    counts = values(
        downloads.decisions_table(spark, out).read().filter("event_id < 1000"),
        "watch_count",
    )
    assert Counter(counts) == {2: 1000}
