"""Tests that recurring jobs do not broadcast growing tables. All titles and messages are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from medialytics.jobs.playback import store_webhooks
from medialytics.jobs.viewer_dashboard import profiles_table, refresh_profiles
from medialytics.operators.joins import union_by_name
from medialytics.session import session_settings, small_broadcasts
from medialytics.workspace import materialize
from tests.support import frame, values, webhook

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_refresh_profiles_does_not_broadcast_large_catalog(spark, out, monkeypatch):
    film_df = frame(spark, "catalog_titles", [{"item_id": "film", "genres": ["Drama"]}])
    filler_df = spark.range(120_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("item_id")
    )
    catalog_df = materialize(union_by_name([film_df, filler_df]))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    store_webhooks(frame(spark, "playback_webhooks", [webhook(1, "2025-04-01")]), out)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    refresh_profiles(
        catalog_df, frame(spark, "viewers", [{"user_id": "ana", "tracked": True}]), out
    )
    item_joins = re.findall(r"\w+Join \[coalesce\(item_id.*", "\n".join(plans))
    assert item_joins and not [
        join
        for join in item_joins
        if join.startswith("Broadcast") and "BuildRight" in join
    ]
    assert values(profiles_table(spark, out).read(), "plays", "top_genre") == [
        (1, "Drama")
    ]


@pytest.mark.parametrize(
    "own, inside", [("64MB", "1048576"), ("256k", "262144"), ("-1", "-1")]
)
def test_small_broadcasts_caps_and_restores_threshold(spark, own, inside):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: own}):
        assert (
            small_broadcasts(lambda rows: spark.conf.get(BROADCAST_THRESHOLD_KEY))(
                rows=spark.range(1)
            )
            == inside
        )
        assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == own
