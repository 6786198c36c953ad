"""Tests for disk budget eviction and storage policy replay, using synthetic data and hand-computed results."""

from datetime import timedelta

from medialytics.plans.downloads import queries
from medialytics.sources.store import read_published
from tests.support import at, collect_records, values, webhook, write_tables

TICK = timedelta(microseconds=1)


def make_lookups(play_times: dict[str, list]) -> list[dict]:
    plays = {
        item: [{"played_at": ts, "percent_watched": 95.0} for ts in play_times[item]]
        for item in play_times
    }
    return [
        {"lookup_id": n, "user_id": "ana", "item_id": item, "plays": plays[item]}
        for n, item in enumerate(plays)
    ]


def test_evicts_least_used_movies_until_within_budget_and_is_idempotent(
    spark, tmp_path, out
):
    imported_at = at("2025-01-01")
    sizes = {
        "classic": 50,
        "loved": 40,
        "large": 30,
        "small": 20,
        "negative": -5,
        "played": 60,
    }
    local_movie = {
        "release_year": 2020,
        "has_file": True,
        "folder": "/data/media/x",
        "imported_at": imported_at,
    }
    movies = [
        local_movie | {"movie_id": n, "title": name, "size_bytes": sizes[name]}
        for n, name in enumerate(sizes)
    ]
    movies[1]["tags"] = ["favorite"]
    titles = [
        movie | {"item_id": movie["title"], "rating": 8.5 - movie["movie_id"]}
        for movie in movies
    ]
    history = make_lookups({"large": [imported_at], "played": [imported_at + TICK]})
    data_dir = write_tables(
        tmp_path / "raw",
        library_movies=movies,
        catalog_titles=titles,
        watch_lookups=history,
    )

    plan = queries.relieve_disk_pressure(spark, data_dir, out, budget_bytes=150)
    assert values(plan, *plan.columns) == [
        (0, 50, 0, "protected", None, None),
        (1, 40, 0, "protected", None, None),
        (2, 30, 0, "evict", 1, 170),
        (3, 20, 0, "evict", 2, 150),
        (4, 0, 0, "keep", 3, None),
        (5, 60, 1, "keep", 4, None),
    ]
    assert values(read_published(spark, f"{out}/evictions"), "movie_id") == [2, 3]
    [report] = collect_records(read_published(spark, f"{out}/disk_report", "json"))
    assert report == {
        "budget_bytes": 150,
        "used_bytes": 200,
        "freed_bytes": 50,
        "bytes_over_budget": 0,
    }
    assert "evict" not in values(
        queries.relieve_disk_pressure(spark, data_dir, out, budget_bytes=150), "action"
    )


def test_play_is_local_at_arrival_or_expiry_and_redownloads_after_expiry(
    spark, tmp_path
):
    arrival = at("2023-01-01 00:20")
    idle_ttl = timedelta(days=180)
    play_times = [
        at("2023-01-01"),
        arrival - TICK,
        arrival + idle_ttl,
        arrival + 2 * idle_ttl + TICK,
    ]
    plays = [
        webhook(n, ts)
        for n, ts in enumerate([*play_times, play_times[-1] + timedelta(minutes=20)])
    ]
    titles = [
        {"item_id": "film", "genres": ["Family"], "size_bytes": 7},
        {"item_id": "classic", "rating": 9.0},
    ]
    plays += [
        webhook(8, "2022-01-01", item="classic", user="guest"),
        webhook(9, "2022-01-01 23:50", item="classic"),
    ]
    viewers = [{"user_id": "ana", "tracked": True}]
    data_dir = write_tables(
        tmp_path, playback_webhooks=plays, catalog_titles=titles, viewers=viewers
    )
    daily_stats = queries.replay_storage_policy(spark, data_dir)
    assert [
        (str(day), *metrics)
        for day, *metrics in values(daily_stats, *daily_stats.columns)
    ] == [
        ("2022-01-01", 0, 2, 0, 0, 0, 0),
        ("2022-01-02", 0, 0, 1, 0, 1, 0),
        ("2023-01-01", 0, 2, 1, 0, 2, 7),
        ("2023-06-30", 1, 0, 0, 0, 2, 7),
        ("2023-12-27", 1, 1, 1, 1, 2, 7),
        ("2024-06-24", 0, 0, 0, 1, 1, 0),
    ]


def test_download_review_counts_only_plays_strictly_between_import_and_removal(
    spark, tmp_path
):
    ended_at = at("2025-02-01")
    removed_at = at("2025-03-01")
    movies = [
        {"item_id": title, "movie_id": n, "title": title, "release_year": 2020}
        for n, title in enumerate("ab")
    ]
    base = {
        "state": "completed",
        "ended_at": ended_at,
        "removed_at": removed_at,
        "size_bytes": 10,
    }
    requests = [
        base
        | {"request_id": n, "movie_id": n % 2, "reason": "rare" if n % 2 else "family"}
        for n in range(4)
    ]
    requests.append(
        {"request_id": 4, "movie_id": 0, "state": "failed", "ended_at": ended_at}
    )
    history = make_lookups(
        {"a": [ended_at, removed_at], "b": [ended_at + TICK, removed_at - TICK]}
    )
    tables = {
        "library_movies": movies,
        "catalog_titles": movies,
        "download_history": requests,
        "watch_lookups": history,
    }
    data_dir = write_tables(tmp_path, **tables)
    review = queries.review_download_rules(spark, data_dir)
    assert values(review, *review.columns) == [
        ("family", 2, 0, 2, 0, 2, 20, 20),
        ("rare", 2, 0, 2, 2, 0, 20, 0),
        ("unknown", 1, 1, 0, 0, 0, 0, 0),
    ]
