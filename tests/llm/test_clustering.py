import hashlib
import math
from itertools import product

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from medialytics.llm import queries
from medialytics.llm.clustering import candidates, cluster, quantize_embeddings
from medialytics.llm.hilbert import hilbert_keys
from medialytics.llm.zone_maps import build_blocks, iter_blocks
from tests.llm.corpus import embeddings
from tests.support import assert_same_rows, read_raw_rows, collect_records, values

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, math.inf]),
    (-5, []),
    (None, [1.0, 1.0]),
]


def reference_kmeans(
    rows: list[tuple], scale: int, k: int, rounds: int, seed: int
) -> tuple[list[tuple], list[list]]:
    """Run brute-force k-means and return each row's (id, cluster, squared distance) along with the centroids."""
    ids = [vec_id for vec_id, _ in rows]
    points = np.floor(np.array([vector for _, vector in rows]) * scale).astype(int)
    shuffled = sorted(
        zip(
            (hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest() for vec_id in ids),
            points.tolist(),
        )
    )
    centroids = np.array([point for _, point in shuffled[:k]])
    for rounds_left in range(rounds, -1, -1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster_id in set(nearest) if rounds_left else ():
            centroids[cluster_id] = (
                points[nearest == cluster_id].sum(axis=0)
                // (nearest == cluster_id).sum()
            )
    return (
        sorted(zip(ids, nearest.tolist(), distances.min(axis=1).tolist())),
        centroids.tolist(),
    )


@pytest.mark.parametrize(
    "dimensions, bits", [(1, 5), (2, 1), (2, 4), (3, 3), (5, 2), (10, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    sorted_cells = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize("block_rows", [1, 7, 256])
def test_matches_brute_force_with_ties_duplicates_and_invalid_rows(spark, block_rows):
    grid = (np.random.default_rng(0).integers(-12, 12, (600, 2)) / 4).tolist()
    rows = [*enumerate([*grid, *[[0.0, 0.0]] * 300]), (0, grid[0]), (1, [-0.001, 2.0])]
    assignments_df, clusters_df = cluster(
        quantize_embeddings(embeddings(spark, rows + INVALID_VECTORS), 2, 2),
        12,
        3,
        5,
        block_rows,
    )
    expected, centroids = reference_kmeans(rows, 2, 12, 3, 5)
    assert values(assignments_df, "vec_id", "cluster", "distance") == expected
    cluster_distances = [
        [distance for _, nearest, distance in expected if nearest == cluster_id]
        for cluster_id in range(12)
    ]
    assert values(clusters_df, "cluster", "centroid", "size", "inertia") == [
        (cluster_id, centroids[cluster_id], len(distances), sum(distances))
        for cluster_id, distances in enumerate(cluster_distances)
    ]


def test_matches_brute_force_on_sample_dataset(spark, datasets):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_raw_rows(datasets["sf0.1"], "embeddings")
    ]
    assignments, centroids = reference_kmeans(rows, 256, 40, 5, 2)
    _, nearest, distances = np.array(assignments).T
    expected = [
        {
            "vec_id": vec_id,
            "cluster": cluster_id,
            "distance": distance,
            "cluster_inertia": distances[nearest == cluster_id].sum(),
            "inertia": distances.sum(),
            "centroid_sha256": hashlib.sha256(
                ",".join(map(str, centroids[cluster_id])).encode()
            ).hexdigest(),
        }
        for vec_id, cluster_id, distance in assignments
    ]
    assert_same_rows(
        collect_records(queries.embedding_clusters(spark, datasets["sf0.1"])), expected
    )


def test_zone_maps_prune_most_centroids_and_duplicates_are_split_across_blocks(spark):
    points = np.random.default_rng(0).integers(0, 1000, (20_000, 3))
    rows = enumerate([*points.tolist(), *[[5, 5, 5]] * 10_000])
    blocks_df = build_blocks(
        quantize_embeddings(embeddings(spark, rows), 3, 1), block_rows=64
    )
    blocks = list(iter_blocks(blocks_df.toArrow().to_batches()))
    assert sorted(np.concatenate([block.vec_ids for block in blocks])) == list(
        range(30_000)
    )
    assert max(len(block.points) for block in blocks) == 64
    assert (
        sum(
            len(candidates(block, points[:100])) * len(block.points) for block in blocks
        )
        < 0.1 * 100 * 30_000
    )


def test_caps_centroid_count_at_vector_count_and_keeps_empty_clusters(spark):
    assignments_df, clusters_df = cluster(
        quantize_embeddings(embeddings(spark, [(1, [3.0]), (2, [3.0])]), 1, 1),
        k=5,
        rounds=2,
    )
    assert values(assignments_df, "cluster") == [0, 0]
    assert values(clusters_df, "cluster", "centroid", "size") == [
        (0, [3], 2),
        (1, [3], 0),
    ]
    assert [
        collect_records(df)
        for df in cluster(
            quantize_embeddings(embeddings(spark, INVALID_VECTORS), 2, 1), 5, 2
        )
    ] == [[], []]


def test_large_components_are_exact_and_potential_overflow_raises(spark):
    rows = [(i, [2.0**30 + 128 * i] * 16) for i in range(9)]
    assignments_df, _ = cluster(
        quantize_embeddings(embeddings(spark, rows), 16, 1), k=2, rounds=2
    )
    assert (
        values(assignments_df, "vec_id", "cluster", "distance")
        == reference_kmeans(rows, 1, 2, 2, 0)[0]
    )
    with pytest.raises(OverflowError, match="too far apart"):
        cluster(
            quantize_embeddings(embeddings(spark, [*rows, (9, [0.0] * 16)]), 16, 1),
            k=2,
            rounds=2,
        )
    with pytest.raises(SparkRuntimeException, match="32 bits"):
        quantize_embeddings(embeddings(spark, rows), 16, 2).collect()
