"""Tests for webhook validation, watch history and the catalog loader. All messages are synthetic."""

import json
from pathlib import Path

import pytest

from medialytics.jobs import playback as jobs
from medialytics.operators import history, playback
from medialytics.sources import responses
from medialytics.sources.store import read_published
from medialytics.sources.webhooks import (
    PLAYBACK_STOP,
    parse_webhooks,
    get_valid_deliveries,
)
from tests.support import (
    at,
    frame,
    message,
    count_stored_rows,
    values,
    webhook,
    write_files,
)

NOON = "2025-03-01 12:00:00"


def test_reports_first_validation_error(spark):
    valid_payload = json.dumps(message())
    expected = {
        valid_payload: None,
        f"{valid_payload} trailing": "malformed",
        f"[{valid_payload}]": "malformed",
        valid_payload[:-1]: "malformed",
        "{}": "missing_user",
        json.dumps(message(user=7, item="")): "missing_user",
        json.dumps(message(item="", event="Other")): "missing_item",
        json.dumps(message(event="playbackstop")): "unknown_event",
        json.dumps(message() | {"Item": "text", "Session": [1]}): None,
    }
    parsed_df = parse_webhooks(
        frame(
            spark,
            "playback_webhooks",
            [webhook(0, NOON, payload) for payload in expected],
        )
    )
    assert dict(values(parsed_df, "payload", "error")) == expected


def test_parses_well_formed_json_objects_regardless_of_unknown_fields(spark):
    prefix = json.dumps(message(position=95) | {"Session": [1], "User": {"Name": 5}})[
        :-1
    ]
    duplicate_key_prefix = f'{prefix}, "X": 1, "X": 1'
    extra_fields = [
        '"Y": {"a": 1, "a": 2}',
        f'"Y": "{"y" * 21_000_000}"',
        f'"{"y" * 60_000}": 1',
        f'"Y": {"9" * 5000}',
    ]
    extra_fields.append(f'"Y": {"[" * 3000}{"]" * 3000}')
    valid_payloads = [
        f"{duplicate_key_prefix}}}",
        *(f"{prefix}, {field}}}" for field in extra_fields),
        f'{{"UserId": "other", {duplicate_key_prefix[1:]}}}',
    ]
    invalid_suffixes = [
        "} x",
        "}}",
        "},{}",
        '},"a":1',
        "",
        ', "Y": NaN}',
        ", 'Y': 1}",
        ', "Item": {"a": tru}}',
        ', "Y": "\\q"}',
    ]
    payloads = [
        *valid_payloads,
        *(duplicate_key_prefix + suffix for suffix in invalid_suffixes),
        f"[{duplicate_key_prefix}}}]",
    ]
    webhooks_df = frame(
        spark,
        "playback_webhooks",
        [webhook(n, NOON, payload) for n, payload in enumerate(payloads)],
    )
    assert values(
        parse_webhooks(webhooks_df),
        "event_id",
        "error",
        "user_id",
        "user_name",
        "position_ticks",
    ) == [
        (
            (n, None, "ana", None, 95)
            if n < len(valid_payloads)
            else (n, "malformed", None, None, None)
        )
        for n in range(len(payloads))
    ]


def test_ninety_percent_completion_threshold_is_inclusive(spark):
    large_runtime = 9 * 10**18
    deliveries = [
        webhook(1, NOON, position=9000, runtime=10_000),
        webhook(1, NOON, position=9000, runtime=10_000),
        webhook(2, NOON, position=8999, runtime=10_000),
        webhook(3, NOON, event="PlaybackProgress"),
        webhook(4, NOON, position=0, runtime=0),
        webhook(5, NOON, position="100"),
        webhook(6, NOON, position=large_runtime // 10 * 9, runtime=large_runtime),
        webhook(7, NOON, position=large_runtime // 10 * 9 - 1, runtime=large_runtime),
    ]
    plays_df = playback.get_completed_plays(
        get_valid_deliveries(
            frame(spark, "playback_webhooks", deliveries), PLAYBACK_STOP
        )
    )
    assert values(plays_df, "event_id", "percent_watched") == [
        (1, 90.0),
        (6, pytest.approx(90.0)),
    ]


def test_classify_networks_accepts_cidr_ranges_and_octet_prefixes(spark):
    client_ips = ["100.64.9.9", "100.65.0.0", "100.640.0.1", "10.255.0.1"]
    webhooks_df = frame(
        spark,
        "playback_webhooks",
        [webhook(n, NOON, client_ip=ip) for n, ip in enumerate(client_ips)],
    )
    networks = {"narrow": "100.64.", "wide": "100.64.0.0/10", "office": "10."}
    classified_df = playback.classify_networks(
        get_valid_deliveries(webhooks_df, details=["client_ip"]), networks
    )
    assert values(classified_df, "event_id", "network") == list(
        enumerate(["narrow", "wide", "remote", "office"])
    )


def test_ingest_quarantines_raw_payloads_and_is_idempotent(spark, out):
    first_batch = [webhook(1, NOON), webhook(1, NOON), webhook(2, NOON, "{cut")]
    jobs.ingest_webhooks(frame(spark, "playback_webhooks", first_batch), out)
    stored_df = jobs.ingest_webhooks(
        frame(spark, "playback_webhooks", [*first_batch, webhook(3, "2025-03-02")]), out
    )
    assert values(stored_df, "event_id", "error") == [
        (1, None),
        (2, "malformed"),
        (3, None),
    ]
    assert values(jobs.bad_messages_table(spark, out).read(), "payload") == ["{cut"]
    assert sorted(path.name for path in Path(out, "events").glob("day=*")) == [
        "day=2025-03-01",
        "day=2025-03-02",
    ]


def make_lookup_row(
    lookup_id: int, fetched_at: str, *plays: tuple[str | None, float | None]
) -> dict:
    play_rows = [
        {"played_at": played_at and at(played_at), "percent_watched": percent}
        for played_at, percent in plays
    ]
    return {
        "lookup_id": lookup_id,
        "user_id": "ana",
        "item_id": "film",
        "fetched_at": at(fetched_at),
        "plays": play_rows,
    }


@pytest.mark.parametrize("newest_first", [False, True])
def test_history_sync_is_order_independent_and_idempotent(spark, out, newest_first):
    older = make_lookup_row(
        9, "2025-04-01", (NOON, 95.0), ("2025-03-02", 50.0), (None, 99.0)
    )
    newer = make_lookup_row(1, "2025-04-02", (NOON, None), (NOON, 100.0))
    lookups = [newer, older] if newest_first else [older, newer]
    for lookup in lookups:
        jobs.sync_history(frame(spark, "watch_lookups", [lookup]), out)
    initial_row_count = count_stored_rows(out)
    jobs.sync_history(frame(spark, "watch_lookups", lookups), out)
    assert count_stored_rows(out) == initial_row_count
    assert values(
        jobs.history_table(spark, out).read(), "lookup_id", "percent_watched"
    ) == [(1, None), (9, 50.0)]
    assert values(
        jobs.untimed_plays_table(spark, out).read(), "lookup_id", "position"
    ) == [(9, 2)]


def test_computes_watch_counts_from_history_responses(spark, tmp_path):
    plays = [
        {
            "timestamp": "2025-06-02T10:30:00Z",
            "playDuration": 5_400_000,
            "percentWatched": 95,
        },
        {
            "timestamp": "2025-06-01T20:15:00Z",
            "playDuration": 5_400_000,
            "percentWatched": 100,
        },
    ]
    response = {
        "lookup_id": 1,
        "user_id": "ana",
        "item_id": "film",
        "fetched_at": "2025-06-03T00:00:00Z",
        "plays": plays,
    }
    input_dir = write_files(
        tmp_path,
        {
            "a.json": json.dumps(response, indent=2),
            "b.json": json.dumps({"plays": plays}),
        },
    )
    lookups_df, rejected_df = responses.read_watch_history(
        spark, input_dir, whole_files=True
    )
    counts_df = history.watch_counts(
        history.filter_completed_history(history.build_play_history(lookups_df))
    )
    assert values(counts_df, "watch_count", "last_watched_at") == [
        (2, at("2025-06-02 10:30:00"))
    ]
    assert values(rejected_df, "error") == ["missing_id"]


def user_item(fetched_at: str, play_count: int | None) -> str:
    envelope = {
        "lookup_id": 1,
        "user_id": "ana",
        "item_id": "a",
        "fetched_at": fetched_at,
    }
    return json.dumps(envelope | {"UserData": {"PlayCount": play_count}})


def test_load_exports_upserts_rows_and_quarantines_invalid_responses(
    spark, tmp_path, out
):
    first_export = {
        "items/1.json": '{"Id": "a", "Name": " Old ", "Genres": [], "Other": {}}\n\n{"Id": "b", "Genres": ["é", null]}',
        "items/2.json": '{"Id": "c"\n{"Id": "d"} x\n{"Name": "no id"}\n{"Id": "e", "ProductionYear": "soon"}\n[]',
        "user_items/1.json": user_item("2025-01-02T00:00:00Z", None),
        "movies/1.json": '[{"id": 1, "hasFile": false}, {"id": 2}]\n[]\n{"id": 3}\n[{"title": "no id"}]',
    }
    jobs.load_exports(spark, write_files(tmp_path / "first", first_export), out)
    errors = values(read_published(spark, f"{out}/bad_responses"), "error")
    assert errors == ["malformed"] * 2 + ["missing_id"] * 2 + ["wrong_type"] * 3

    second_export = {
        "items/1.json": '{"Id": "a", "Name": "Not this", "X": 1, "X": 2, "Name": "New"}',
        "user_items/1.json": user_item("2025-01-01T00:00:00Z", 5),
        "movies/1.json": '[{"id": 1, "hasFile": true}]',
    }
    tables = jobs.load_exports(
        spark, write_files(tmp_path / "second", second_export), out
    )
    assert values(tables.items.read(), "item_id", "title", "genres") == [
        ("a", "New", None),
        ("b", None, ["é", None]),
    ]
    assert values(tables.movies.read(), "movie_id", "has_file") == [
        (1, True),
        (2, None),
    ]
    assert values(tables.user_items.read(), "play_count") == [None]
