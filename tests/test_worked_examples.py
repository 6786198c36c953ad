"""Test queries on small synthetic tables against hand-computed results, covering boundary values, ties and nulls."""

from datetime import date

import pytest

from medialytics.plans.index import get_all_queries
from tests.support import at, values, webhook, write_tables

QUERIES = get_all_queries()
MONDAY, NOON = "2025-03-03", "2025-03-03 12:00:00"
LOCAL_MOVIE = {"folder": "/data/media/x", "has_file": True, "release_year": 2000}


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to get a query's sorted column values."""

    def prepare_tables(**tables: list[dict]):
        data = write_tables(tmp_path, **tables)
        return lambda name, *columns, **options: values(
            QUERIES[name](spark, data, **options), *columns
        )

    return prepare_tables


def rows(columns: str, *records: tuple, **shared) -> list[dict]:
    """Build row dicts from tuples and ``shared`` defaults. Tuples may omit trailing columns."""
    return [shared | dict(zip(columns.split(), record)) for record in records]


def make_lookups(*histories: tuple) -> list[dict]:
    """Build one lookup row per ``(user, item, plays)`` tuple, where each play is ``(time, percent watched)``."""
    return [
        {
            "lookup_id": lookup_id,
            "user_id": user,
            "item_id": item,
            "fetched_at": at("2025-12-01"),
        }
        | {
            "plays": [
                {"played_at": at(time), "percent_watched": percent}
                for time, percent in plays
            ]
        }
        for lookup_id, (user, item, plays) in enumerate(histories)
    ]


def lines(log_file: str, *messages: str) -> list[dict]:
    """Build log rows, repeating each one to simulate duplicate delivery."""
    return rows("line_id message", *enumerate(messages), log_file=log_file) * 2


def rules(**files: list[str]) -> list[dict]:
    return [
        {
            "rule_file": f"block/{name}.txt" if "list" in name else f"{name}.conf",
            "line_no": line_no,
            "rule_text": text,
        }
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]


def test_overrides_apply_by_title_then_genre_then_threshold(ask):
    titles = [
        ("always", "always", ["Horror"]),
        ("never", "never", None, 9.0),
        ("ask", "Never", ["Horror", None], 9.0),
    ]
    plays = [
        ("ana", "always"),
        ("ana", "never"),
        ("ana", "ask"),
        ("ana", "gone"),
        ("guest", "gone"),
        ("who", "ask"),
    ]
    plays += [("bo", "gone")] * 2 + [("bo", "ask")]
    result = ask(
        catalog_titles=rows("item_id manual_rule genres rating", *titles),
        viewers=rows(
            "user_id tracked watch_threshold excluded_genres",
            ("ana", True, 1, ["Horror"]),
            ("guest", None, 1),
            ("bo", True, 3, [None, "horror"]),
        ),
        playback_webhooks=[
            webhook(n, NOON, user=user, item=item)
            for n, (user, item) in enumerate(plays)
        ],
    )
    assert result(
        "decisions_with_overrides", "event_id", "download", "reason", "changed"
    ) == [
        (0, True, "title_always", True),
        (1, False, "title_never", True),
        (2, False, "genre_excluded", True),
        (3, True, "rewatch", True),
        (4, False, "stream_only", False),
        (5, True, "classic", False),
        (6, False, "stream_only", True),
        (7, False, "stream_only", True),
        (8, True, "classic", False),
    ]
    assert result("tracked_plays", "event_id") == [0, 1, 2, 3, 6, 7, 8]
    assert result("unmanaged_titles", "item_id") == ["ask", "gone", "never"]


def test_retention_tiers_play_enrichment_and_threshold_scenarios(ask):
    titles = [
        ("a", " ÉTÉ ", 8.5, 1),
        ("b", "Uncut", 5.0, 2),
        ("c", "Kite", None, 5),
        ("d", "Tag", 1.0, None),
    ]
    result = ask(
        catalog_titles=rows(
            "item_id title rating size_bytes",
            *titles,
            item_type="Movie",
            release_year=2000,
        ),
        library_movies=rows(
            "movie_id title tags",
            (7, "été"),
            (6, "Été"),
            (8, "tag", ["favorite"]),
            (9,),
            **LOCAL_MOVIE,
        ),
        viewers=rows("user_id tracked", ("ana", True)),
        playback_webhooks=[
            webhook(n, f"2025-03-0{n}", item=item) for n, item in enumerate("abccde", 1)
        ],
    )
    assert result("retention_tiers", "event_id", "tier") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 1),
        (6, 3),
    ]
    assert [
        row for row in result("enrich_plays", "movie_id", "is_local") if any(row)
    ] == [(6, True), (8, True)]
    setting_columns = ("watch_threshold", "classic_rating", "rare_enabled")
    grid = result(
        "threshold_what_if",
        *setting_columns,
        "triggered_plays",
        "kept_titles",
        "bytes_kept",
        "saved_pct",
    )
    assert len(grid) == 12 and set(grid) >= {
        (1, 9.0, False, 6, 5, 8, 0.0),
        (2, 8.5, True, 3, 3, 8, 0.0),
        (2, 9.0, False, 1, 1, 5, 37.5),
        (3, 8.5, False, 1, 1, 1, 87.5),
        (3, 9.0, True, 1, 1, 2, 75.0),
        (3, 9.0, False, 0, 0, 0, 100.0),
    }


def test_history_audit_has_inclusive_one_minute_tolerance(ask):
    result = ask(
        playback_webhooks=[
            webhook(n, NOON, item=item) for n, item in enumerate("abcde")
        ],
        watch_lookups=make_lookups(
            ("ana", "a", [("2025-03-03 11:59:00", 90.0)]),
            ("ana", "b", [("2025-03-03 12:01:00", 100.0), (NOON, 1.0)]),
            ("ana", "c", [("2025-03-03 12:01:00.000001", 100.0)]),
            ("ana", "d", [(NOON, None), ("2025-03-03 12:00:30", 89.9)]),
            ("bo", "e", [(NOON, 100.0)]),
        ),
    )
    expected = [("c", "play_missing"), ("d", "not_completed"), ("e", "no_history")]
    assert result("audit_history_sync", "item_id", "problem") == expected


def test_watch_counts_rankings_and_download_reports(ask):
    two_plays = [(MONDAY, 90.0), (NOON, 100.0)]
    lookups = make_lookups(
        ("bo", "b", two_plays),
        ("ana", "a", two_plays),
        ("ana", "c", [(NOON, 5.0)]),
        *[("cy", "c", [])] * 2,
    )
    result = ask(
        watch_lookups=[
            lookup | {"play_count": count}
            for lookup, count in zip(lookups, (9, None, 0, 4, None))
        ],
        catalog_titles=rows("item_id title release_year", ("b", "Kite", 2000)),
        library_movies=rows(
            "movie_id title imported_at size_bytes",
            (1, "kite", at(NOON), 5),
            (2, "kite", at("2025-03-02 23:59:59"), 7),
            (3, "unknown", at(MONDAY)),
            (4, "kite", None, 100),
            **LOCAL_MOVIE,
        ),
    )
    assert result(
        "resolve_watch_counts", "user_id", "item_id", "watch_count", "source"
    ) == [
        ("ana", "a", 2, "history"),
        ("ana", "c", 0, "server"),
        ("bo", "b", 2, "history"),
        ("cy", "c", 0, "none"),
    ]
    assert result("top_rewatched", "place", "item_id", "title", "rewatches") == [
        (1, "a", None, 1),
        (2, "b", "Kite", 1),
    ]
    recent_plays = result("recent_plays", "scope", "place", "item_id", limit=3)
    assert recent_plays[:4] == [
        ("all", 1, "a"),
        ("all", 2, "c"),
        ("all", 3, "b"),
        ("item", 1, "a"),
    ]
    assert result("downloaded_not_rewatched", "movie_id", "earlier_plays") == [
        (1, 2),
        (3, 0),
    ]
    assert result(
        "weekly_download_summary",
        "week_start",
        "movies",
        "total_bytes",
        "running_bytes",
    ) == [(date(2025, 2, 24), 1, 7, 7), (date(2025, 3, 3), 2, 5, 12)]


def test_conversion_stats_by_release_group_and_recent_attempts(ask):
    attempts = [
        (1, "A", True, at(NOON)),
        (2, "A", False, at(NOON), "SDR"),
        (3, None, True),
        (4, "", None, at(MONDAY)),
    ]
    result = ask(
        conversion_attempts=rows(
            "conversion_id release_group success attempted_at hdr_type", *attempts
        )
    )
    assert result("release_group_counts", "release_group", "total") == [
        (None, 1),
        ("", 1),
        ("A", 2),
    ]
    assert result("recent_conversions", "place", "conversion_id") == [
        (1, 2),
        (2, 1),
        (3, 4),
        (4, 3),
    ]
    assert result(
        "hdr_reliability_by_group",
        "level",
        "release_group",
        "hdr_type",
        "files",
        "success_pct",
    ) == [
        ("detail", None, None, 1, 100.0),
        ("detail", "A", None, 1, 100.0),
        ("detail", "A", "SDR", 1, 0.0),
        ("group", None, None, 1, 100.0),
        ("group", "A", None, 2, 50.0),
        ("total", None, None, 3, pytest.approx(200 / 3)),
    ]


def test_union_mount_broken_symlinks_unplayable_movies_and_storage_usage(ask):
    files = [
        ("/remote/magnets/m.mkv",),
        ("/remote/history/m.mkv", 3),
        ("/remote/links/x/y/l.mkv", 4),
        ("/top", 9),
    ]
    links = [
        ("/a/good.mkv", "..//data/./cloud/m.mkv"),
        ("/b/old.MKV", "/data/cloud/links/m.mkv"),
        ("/b/next.mkv", "old.MKV"),
        ("/c/folder", "/remote"),
        ("/c/sub/null.mkv", None),
    ]
    listing = rows("file_path size_bytes", *files, kind="file") + rows(
        "file_path link_target", *links, kind="link"
    )
    movies = rows(
        "movie_id folder", (1, "/a"), (2, "/b"), (3, "/c"), (4, None), has_file=True
    )
    result = ask(file_listings=listing * 2, library_movies=movies)
    mounted = result(
        "union_cloud_listings", "mount_path", "upstream", "size_bytes", "copies"
    )
    assert mounted == [("/data/cloud/m.mkv", "magnets", None, 2)]
    assert result("broken_symlinks", "file_path", "target", "proposed_target") == [
        ("/b/old.MKV", "/data/cloud/links/m.mkv", "/data/cloud/m.mkv"),
        ("/c/folder", "/remote", None),
        ("/c/sub/null.mkv", None, None),
    ]
    unplayable = result("unplayable_movies", "movie_id", "videos", "problem")
    assert unplayable == [(2, 2, "broken_link"), (3, 0, "no_video"), (4, 0, "no_video")]
    assert result("storage_usage", "folder", "depth", "files", "total_bytes") == [
        ("/remote", 1, 3, 7),
        ("/remote/history", 2, 1, 3),
        ("/remote/links", 2, 1, 4),
        ("/remote/links/x", 3, 1, 4),
        ("/remote/magnets", 2, 1, 0),
    ]


def test_asset_filters_map_cells_timeline_and_visibility(ask):
    assets = rows(
        "asset_id owner_id taken_at lat lon albums link_keys",
        (1, "ana", None, -10.0, 90.0, ["trip"], ["key"]),
        (2, "ana", at("2025-01-01"), -0.25, 0.0, None, ["key"]),
        (3, "bo", at("2024-12-31 23:59:59"), 0.0, 0.0, [None], ["trip"]),
        (4, "bo", at("2024-12-01"), 90.5, None),
        modified_at=at("2024-01-01"),
    )
    grants = {
        "ana": [("Partner", "bo"), ("album", None)],
        "bo": [("partner", "ana"), ("album", "trip")],
        "cy": [
            ("partner", "bo"),
            ("link", "key"),
            ("album", "trip"),
            ("album", "trip"),
        ],
    }
    viewers = [
        {"user_id": user, "photo_grants": rows("kind subject", *user_grants)}
        for user, user_grants in grants.items()
    ]
    result = ask(photo_assets=assets, viewers=viewers)
    assert result("filter_assets", "asset_id", "captured_at") == [(1, at("2024-01-01"))]
    assert result("asset_map_cells", "lat_cell", "lon_cell", "assets") == [
        (-20, 180, 1),
        (-1, 0, 1),
    ]
    assert [
        row[1:]
        for row in result(
            "asset_timeline", "owner_id", "grain", "period_start", "assets"
        )
    ][6:] == [
        ("day", date(2024, 12, 1), 1),
        ("day", date(2024, 12, 31), 1),
        ("month", date(2024, 12, 1), 2),
        ("year", date(2024, 1, 1), 2),
    ]
    assert result("visible_assets", "user_id", "asset_id", "via") == [
        *[("ana", 1, "owner"), ("ana", 2, "owner")],
        *[
            ("bo", 1, "partner"),
            ("bo", 2, "partner"),
            ("bo", 3, "owner"),
            ("bo", 4, "owner"),
        ],
        *[
            ("cy", 1, "album"),
            ("cy", 2, "link"),
            ("cy", 3, "partner"),
            ("cy", 4, "partner"),
        ],
    ]


def test_semantic_face_and_object_search(ask):
    def make_vector(length: int, *prefix: float) -> list[float]:
        return [*prefix, *[0.0] * (length - len(prefix))]

    def make_photo(
        asset_id: int, prefix: tuple, *labels: tuple, owner: str = "ana"
    ) -> dict:
        faces = [
            {"embedding": make_vector(32, 0, 1)},
            {"embedding": make_vector(32, *prefix)},
        ]
        features = {
            "embedding": make_vector(64, *prefix),
            "faces": faces,
            "detections": rows("label score", *labels),
        }
        return {"asset_id": asset_id, "owner_id": owner} | features

    searches = [
        None,
        *rows(
            "kind embedding", ("text", make_vector(64, 2)), ("face", make_vector(32, 1))
        ),
    ]
    result = ask(
        photo_assets=[
            make_photo(2, (4, 3), (" Car", 0.9), ("dog", 0.1), ("dog", 0.5)),
            make_photo(1, (8, 6), ("car", 0.5), ("dog", 0.6)),
            make_photo(3, (-3, 4), ("car", 1.0), ("car", 1.0), ("dog", None)),
            make_photo(4, (0,)),
            make_photo(5, (1,), owner="bo"),
        ],
        viewers=[{"user_id": "ana", "searches": searches}],
    )
    columns = ("search_no", "place", "asset_id", "similarity")
    assert result("semantic_search", *columns) == [
        (2, 1, 1, 0.8),
        (2, 2, 2, 0.8),
        (2, 3, 3, -0.6),
    ]
    assert result("face_search", *columns) == [(3, 1, 1, 0.8), (3, 2, 2, 0.8)]
    assert result("object_search", "place", "asset_id", "match_score") == [
        (1, 1, 0.5),
        (2, 2, 0.5),
    ]


def test_dns_access_statistics_and_blocklists(ask):
    home_ip, guest_ip = "10.0.255.255", "10.1.0.0"
    queries = [
        (home_ip, "X.ads.test."),
        (home_ip, "x.ads.test"),
        (home_ip, "ads.test"),
        (home_ip, "a.test"),
        (home_ip, "a.lan"),
    ]
    queries += [(home_ip, ""), (guest_ip, "ads.test"), (None, "ads.test")]
    result = ask(
        dns_queries=rows(
            "query_id client_ip qname",
            *((n, *query) for n, query in enumerate(queries)),
            ts=at(NOON),
        )
        * 2,
        network_rules=rules(
            ranges=[
                "10.0.0.0/8 allow",
                "10.1.0.0/16 allow",
                "10.1.0.0/16 refuse# guests",
            ],
            rewrites=["*.lan 10.0.0.1#x"],
            list1=["||ads.test^", "a.lan", "a.test##.banner"],
            list2=["0.0.0.0 ads.test a.test"],
            list3=["unused.test"],
        ),
    )
    access = result(
        "dns_client_access", "client_ip", "queries", "allowed", "prefix_bits"
    )
    assert access == [
        (None, 1, False, None),
        (home_ip, 6, True, 8),
        (guest_ip, 1, False, 16),
    ]
    assert ("rewritten", "10.0.0.1") in result(
        "filter_dns_queries", "verdict", "answer"
    )
    client_stats = result(
        "dns_client_stats", "client_ip", "blocked", "blocked_share", "domains"
    )
    assert client_stats == [
        (None, 0, 0.0, 1),
        (home_ip, 4, 4 / 6, 4),
        (guest_ip, 0, 0.0, 1),
    ]
    top_domains = result(
        "top_blocked_domains", "place", "domain", "queries", "client_count"
    )
    assert top_domains == [
        (1, "x.ads.test", 2, 1),
        (2, "a.test", 1, 1),
        (3, "ads.test", 1, 1),
    ]
    metric_columns = ("entries", "entries_used", "queries_blocked", "queries_only_here")
    blocklist_stats = result("blocklist_usefulness", "list_name", *metric_columns)
    assert [metrics for _, *metrics in blocklist_stats] == [
        [2, 1, 3, 2],
        [2, 2, 2, 1],
        [1, 0, 0, 0],
    ]


def test_requests_use_first_route_with_exact_host_match(ask):
    urls = ["https://me@TV.lan.:8/a?url=b", "http://x.tv.lan", "tv.lan/a", "http://#a"]
    result = ask(
        service_logs=lines(
            "access.log", *(f"request url={url} status=200" for url in urls)
        ),
        network_rules=rules(
            routes=["tv.lan broken x", "TV.lan films 80#main", "tv.lan other 81"]
        ),
    )
    assert result(
        "route_requests", "line_id", "host", "service", "port", "matched"
    ) == [
        (0, "tv.lan", "films", 80, True),
        (1, "x.tv.lan", None, None, False),
        (2, None, None, None, False),
        (3, None, None, None, False),
    ]
