"""Tests for the generic operators, covering parity with pure-Python results and behaviour under data skew."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from medialytics.operators import graph
from medialytics.operators.joins import many_to_many_join, lookup_join
from medialytics.operators.ranking import number_rows, top_per_key
from medialytics.operators.running import as_of, with_trailing_count
from medialytics.session import session_settings
from tests.support import (
    NO_BROADCAST_CONF,
    at,
    find_connected_components,
    get_executed_plan,
    frame,
    collect_records,
    values,
)

TIMESTAMPED_SCHEMA = "id int, key string, ts timestamp"


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def generate_timestamped_rows(count: int, seed: int) -> list[dict]:
    """Generate rows with coarse timestamps around the Unix epoch to force ties. About half share a hot key."""
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", "cold", None]),
            "ts": at("1970-01-01")
            + timedelta(
                minutes=10 * rng.randint(-40, 40), microseconds=rng.randint(-1, 1)
            ),
        }
        for row_id in range(count)
    ]


@pytest.mark.parametrize(
    "span", [timedelta(), timedelta(minutes=20), timedelta(hours=3)]
)
def test_trailing_count_includes_window_bounds_and_ties(spark, many_slices, span):
    rows = generate_timestamped_rows(400, seed=1)
    counted_df = with_trailing_count(
        frame(spark, TIMESTAMPED_SCHEMA, rows), ["key"], "ts", span, "n"
    )
    expected = [
        (
            row["id"],
            sum(
                other["key"] == row["key"]
                and row["ts"] - span <= other["ts"] <= row["ts"]
                for other in rows
            ),
        )
        for row in rows
    ]
    assert values(counted_df, "id", "n") == expected


def test_trailing_count_distributes_tied_hot_key_rows_across_partitions(
    spark, many_slices
):
    skewed_df = spark.range(20_000).withColumns(
        {"key": F.lit("hot"), "ts": F.lit(at("2025-01-01"))}
    )
    counted_df = with_trailing_count(skewed_df, ["key"], "ts", timedelta(days=1), "n")
    partition_counts = values(
        counted_df.groupBy(F.spark_partition_id(), "n").count(), "n", "count"
    )
    assert (
        {n for n, _ in partition_counts}
        == {sum(count for _, count in partition_counts)}
        == {20_000}
    )
    assert len(partition_counts) > 1


def test_as_of_join_finds_latest_match_across_partitions(spark, many_slices):
    left_rows = generate_timestamped_rows(300, seed=2)
    right_rows = generate_timestamped_rows(25, seed=3)
    joined_df = as_of(
        frame(spark, TIMESTAMPED_SCHEMA, left_rows),
        frame(spark, TIMESTAMPED_SCHEMA, right_rows),
        ["key"],
        "ts",
        "mark",
    )

    def find_latest_match_id(row: dict) -> int | None:
        candidates = [
            (right["ts"], right["id"])
            for right in right_rows
            if right["key"] == row["key"] and right["ts"] <= row["ts"]
        ]
        return max(candidates)[1] if candidates else None

    actual = values(joined_df.withColumn("found", F.col("mark.id")), "id", "found")
    assert actual == [(row["id"], find_latest_match_id(row)) for row in left_rows]


def test_row_numbers_are_consecutive_across_partitions(spark, many_slices):
    rows = generate_timestamped_rows(500, seed=4)
    numbered_rows = collect_records(
        number_rows(
            frame(spark, TIMESTAMPED_SCHEMA, rows), ["key"], [F.desc("ts"), "id"], "n"
        )
    )
    for key in ("hot", "cold", None):
        sorted_rows = sorted(
            (row for row in numbered_rows if row["key"] == key),
            key=lambda row: (-row["ts"].timestamp(), row["id"]),
        )
        assert [row["n"] for row in sorted_rows] == list(
            range(1, sum(row["key"] == key for row in rows) + 1)
        )


def test_top_per_key_applies_small_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(5000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert values(top_df, "id") == [4996, 4997, 4998, 4999]


def test_top_per_key_ranks_rows_with_large_limit(spark):
    top_df = top_per_key(
        spark.range(5000).withColumn("key", F.col("id") % 2), ["key"], ["id"], 1500
    )
    assert values(top_df, "id", "place") == [
        (row_id, row_id // 2 + 1) for row_id in range(3000)
    ]


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    facts_df = spark.range(0, 200_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    counts_df = facts_df.groupBy("key").count()
    skew_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_conf):
        totals_df = (
            lookup_join(facts_df, counts_df, ["key"])
            .groupBy("key")
            .agg(F.sum(F.col("id") * F.col("count")).alias("total"))
        )
        assert "skew=true" in get_executed_plan(totals_df.agg(F.max("total")))


def test_lookup_join_is_null_safe(spark):
    df = frame(spark, "key string", [{"key": "a"}, {"key": ""}, {}])
    lookup_df = frame(
        spark, "key string, found int", [{"key": "a", "found": 1}, {"found": 2}]
    )
    assert values(lookup_join(df, lookup_df, ["key"]), "key", "found") == [
        (None, 2),
        ("", None),
        ("a", 1),
    ]


def test_many_to_many_join_emits_each_pair_once_for_skewed_keys(spark):
    left_rows = generate_timestamped_rows(30, seed=6)
    right_rows = generate_timestamped_rows(40, seed=7)
    right_df = frame(spark, TIMESTAMPED_SCHEMA, right_rows).select(
        "key", F.col("id").alias("other")
    )
    pairs = values(
        many_to_many_join(
            frame(spark, TIMESTAMPED_SCHEMA, left_rows), right_df, ["key"], block_rows=3
        ),
        "id",
        "other",
    )
    assert pairs == [
        (left["id"], right["id"])
        for left in left_rows
        for right in right_rows
        if left["key"] == right["key"]
    ]


def test_connected_components_handles_path_star_and_random_edges_across_partitions(
    spark, many_slices
):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(edges * 2, "left long, right long").repartition(8)
    actual = values(graph.connected_components(edges_df), "node", "root")
    assert actual == sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )
