"""Tests for the learned models: quality on held-out plays and no temporal leakage."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from medialytics.learning import rewatch, thresholds
from medialytics.plans import sql
from medialytics.plans.downloads.queries import tune_watch_thresholds
from medialytics.plans.inputs import read_completed_history
from medialytics.plans.playback import queries
from medialytics.sources.tables import read_table
from tests.support import at, frame, values, write_tables


def test_features_do_not_leak_future_plays(spark, datasets):
    plays_df = read_completed_history(spark, datasets["sf0.01"])
    catalog_df = read_table(spark, datasets["sf0.01"], "catalog_titles")
    cutoff = F.lit(at("2025-08-01"))
    full_history_df = rewatch.build_first_watch_features(plays_df, catalog_df).filter(
        F.col("first_watched_at") <= cutoff
    )
    as_of_df = rewatch.build_first_watch_features(
        plays_df.filter(F.col("played_at") <= cutoff), catalog_df
    )
    assert values(full_history_df, "user_id", "item_id", "features") == values(
        as_of_df, "user_id", "item_id", "features"
    )


def test_thresholds_adjust_by_one_step_based_on_download_usage(spark, tmp_path):
    titles = [
        {"item_id": name, "title": name, "release_year": 2000} for name in ("a", "b")
    ]
    titles.append(
        {"item_id": "classic", "title": "classic", "release_year": 2000, "rating": 9.0}
    )
    file_metadata = {
        "folder": "/data/media/x",
        "has_file": True,
        "imported_at": at("2025-06-01"),
        "size_bytes": 7,
    }
    pre_import = ["2025-03-03", "2025-06-01"]
    pre_and_post_import = [*pre_import, "2025-07-01"]
    five_pre_import = [f"2025-05-0{day}" for day in range(1, 6)]
    play_dates = {
        "wasteful": {"a": pre_import, "b": pre_import},
        "at the top": {"a": five_pre_import, "b": five_pre_import},
        "below the threshold": {"a": ["2025-05-01"], "b": ["2025-03-02", "2025-06-01"]},
        "keen": {"a": pre_and_post_import, "b": pre_and_post_import},
        "mixed": {"a": pre_and_post_import, "b": pre_import},
        "one miss": {"a": pre_import, "classic": pre_import},
        "latecomer": {"a": ["2025-07-01"], "b": ["2025-07-01"]},
    }
    lookups = [
        {
            "user_id": user,
            "item_id": item,
            "plays": [{"played_at": at(day), "percent_watched": 100.0} for day in days],
        }
        for user, dates_by_item in play_dates.items()
        for item, days in dates_by_item.items()
    ]
    viewers = [
        {
            "user_id": user,
            "tracked": True,
            "watch_threshold": 5 if user == "at the top" else None,
        }
        for user in play_dates
    ]
    data_dir = write_tables(
        tmp_path,
        catalog_titles=titles,
        library_movies=[
            title | file_metadata | {"movie_id": movie_id}
            for movie_id, title in enumerate(titles)
        ],
        watch_lookups=lookups,
        viewers=[*viewers, {"user_id": "guest"}],
    )
    updated_df = thresholds.apply_thresholds(
        read_table(spark, data_dir, "viewers"), tune_watch_thresholds(spark, data_dir)
    )
    expected = {
        "wasteful": 3,
        "at the top": 5,
        "keen": 1,
        "mixed": 2,
        "one miss": 2,
        "latecomer": 2,
        "guest": None,
    }
    assert dict(values(updated_df, "user_id", "watch_threshold")) == expected | {
        "below the threshold": 2
    }
    assert set(
        values(
            tune_watch_thresholds(spark, data_dir, last_tuned=at("2025-08-01")),
            "action",
        )
    ) == {"keep"}


def test_monthly_tuning_counts_each_download_exactly_once(spark):
    imports = [
        ("2025-05-02", True),
        ("2025-05-03", False),
        ("2025-05-20", True),
        ("2025-06-02", False),
    ]
    rows = [
        {"user_id": "ana", "imported_at": at(day), "used": used}
        for day, used in imports
    ]
    downloads_df = frame(
        spark,
        "user_id string, imported_at timestamp, size_bytes bigint, used boolean",
        rows,
    )
    viewers_df = frame(spark, "viewers", [{"user_id": "ana", "tracked": True}])
    run_times = [None, at("2025-06-01"), at("2025-07-01"), at("2025-08-01")]
    tuned_dfs = [
        thresholds.tune_thresholds(downloads_df, viewers_df, now, last_run)
        for last_run, now in pairwise(run_times)
    ]
    assert [values(df, "downloads", "used_downloads") for df in tuned_dfs] == [
        [(1, 1)],
        [(2, 1)],
        [(1, 0)],
    ]
