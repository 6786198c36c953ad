"""Detect exact and near duplicates among each owner's photos.

Identical embeddings are deduplicated before the search, so any number of copies is searched as a single point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.operators.graph import connected_components
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.photo_search import get_photo_embeddings
from medialytics.operators.similarity import (
    HyperplaneLsh,
    find_similar_pairs,
    find_spanning_edges,
)
from medialytics.workspace import materialize, get_task_count

NEAR_DUPLICATE_LSH = HyperplaneLsh(threshold=0.98, planes=20)

_COPIES_PER_ROW = 256


def find_near_duplicates(
    assets: DataFrame, lsh: HyperplaneLsh = NEAR_DUPLICATE_LSH
) -> DataFrame:
    """Find pairs of photos with the same owner and nearly identical embeddings.

    The output is quadratic in the size of the largest duplicate set, unlike that of :func:`assign_duplicate_groups`.
    """
    embeddings = get_photo_embeddings(assets)
    points = materialize(deduplicate_embeddings(assets))
    duplicated = points.filter(F.col("copies") > 1)
    self_pairs = duplicated.select(
        "owner_id",
        F.col("id").alias("left"),
        F.col("id").alias("right"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = find_similar_pairs(points, lsh).unionByName(self_pairs)

    # Split each point's duplicates into small chunks to spread pair generation for large sets across tasks.
    duplicated = duplicated.withColumn(
        "packs", F.ceil(F.col("copies") / _COPIES_PER_ROW)
    )
    chunks = materialize(
        lookup_join(embeddings, duplicated, ["owner_id", "embedding"], "inner")
        .groupBy("id", F.pmod(F.xxhash64("asset_id"), "packs").alias("pack"))
        .agg(F.collect_list("asset_id").alias("assets"))
    )
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, duplicated.select("id", "packs").toDF(side, f"{side}_packs"), [side]
        )
    for side in ("left", "right"):
        chunk_index = F.explode(
            F.sequence(F.lit(0), F.coalesce(f"{side}_packs", F.lit(1)) - 1)
        )
        side_chunks = chunks.toDF(side, f"{side}_pack", "assets")
        pairs = lookup_join(
            pairs.withColumn(f"{side}_pack", chunk_index),
            side_chunks,
            [side, f"{side}_pack"],
        )
        pairs = pairs.withColumn(
            f"{side}_assets", F.coalesce("assets", F.array(side))
        ).drop("assets")
        pairs = pairs.repartition(
            get_task_count(assets.sparkSession),
            "left",
            "right",
            "left_pack",
            f"{side}_pack",
        )
    left, right = F.col("one"), F.col("other")
    return (
        pairs.withColumn("one", F.explode("left_assets"))
        .withColumn("other", F.explode("right_assets"))
        .filter((F.col("left") != F.col("right")) | (left < right))
        .select(
            F.least(left, right).alias("asset_a"),
            F.greatest(left, right).alias("asset_b"),
            "owner_id",
            "similarity",
        )
    )


def assign_duplicate_groups(
    assets: DataFrame, lsh: HyperplaneLsh = NEAR_DUPLICATE_LSH
) -> DataFrame:
    """Group assets that are transitively connected by equal checksums or near-duplicate embeddings."""
    edges = build_duplicate_edges(
        assets, materialize(deduplicate_embeddings(assets)), lsh
    )
    # Edges never cross owners, so partitioning by owner resolves each in one pass unless its partition is split.
    roots = connected_components(edges.hint("rebalance", "owner_id"))
    members = roots.select(
        F.col("node").alias("asset_id"), F.col("root").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = assets.select("asset_id", "owner_id").join(members, "asset_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "asset_id"))
    return lookup_join(grouped, group_sizes, ["group_id"]).fillna({"group_size": 1})


def deduplicate_embeddings(assets: DataFrame) -> DataFrame:
    """Return each owner's distinct valid embeddings, with the lowest asset ``id`` and the number of ``copies``."""
    return _get_canonical_assets(get_photo_embeddings(assets), "embedding")


def build_duplicate_edges(
    assets: DataFrame,
    points: DataFrame,
    lsh: HyperplaneLsh,
    existing_points: DataFrame | None = None,
) -> DataFrame:
    """Build edges between duplicates in ``assets``, and to ``existing_points`` as in ``find_spanning_edges``.

    ``points`` is the materialized result of :func:`deduplicate_embeddings`.
    """
    return union_by_name(
        [
            find_spanning_edges(points, lsh, existing_points),
            _link_to_canonical_assets(
                get_photo_embeddings(assets), points, "embedding"
            ),
            _link_to_canonical_assets(
                assets, _get_canonical_assets(assets, "checksum"), "checksum"
            ),
        ]
    )


def _get_canonical_assets(assets: DataFrame, column: str) -> DataFrame:
    return assets.groupBy("owner_id", column).agg(
        F.min("asset_id").alias("id"), F.count("*").alias("copies")
    )


def _link_to_canonical_assets(
    assets: DataFrame, canonical_assets: DataFrame, column: str
) -> DataFrame:
    duplicates = lookup_join(
        assets,
        canonical_assets.filter(F.col("copies") > 1),
        ["owner_id", column],
        "inner",
    )
    return duplicates.select(
        "owner_id", F.col("id").alias("left"), F.col("asset_id").alias("right")
    )
