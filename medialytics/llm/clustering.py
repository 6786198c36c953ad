"""Exact k-means on integer vectors, using zone maps to prune the candidate centroids for each block.

Vectors are shuffled once, into blocks ordered along the Hilbert curve. Each iteration reads the blocks in place and
shuffles only per-centroid partial sums. Integer arithmetic throughout makes the results independent of partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.llm.shards import filter_finite_vectors
from medialytics.llm.zone_maps import Block, build_blocks, iter_blocks
from medialytics.session import session_settings
from medialytics.workspace import materialize

# Each block row holds many vectors, so use much smaller batches than the default.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` for each vector.
    ``clusters`` has ``cluster``, ``centroid``, ``size`` and ``inertia``, the sum of its members' squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component ``x`` quantized to ``floor(scale * x)``.

    Rows are dropped if the id is null, or if the vector is null, has the wrong length, or contains a null or non-finite
    component. Other columns are ignored. The job fails if a scaled component overflows 32 bits.
    """
    valid_df = filter_finite_vectors(embeddings, column).filter(
        F.size("vector") == dimensions
    )
    overflow_error = F.raise_error(F.lit("a scaled component does not fit 32 bits"))
    scaled = F.transform(
        "vector",
        lambda x: F.coalesce(F.floor(x * scale).try_cast("int"), overflow_error),
    )
    return valid_df.select("vec_id", scaled.alias("vector"))


def cluster(
    vectors: DataFrame, k: int, rounds: int, seed: int = 0, block_rows: int = 256
) -> ClusteringResult:
    """Run Lloyd's algorithm on the output of :func:`quantize_embeddings`, followed by a final assignment step.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``SEED:ID``, or all if there are fewer. Each
    vector is assigned to the nearest centroid, with ties broken by lowest index. A centroid is updated to the floor of
    its members' mean, or left unchanged if its cluster is empty. Duplicate rows each count; empty input gives no clusters.

    Only the ``k`` centroids are collected or broadcast.
    """
    if k < 1:
        raise ValueError("at least one cluster is needed")
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("vec_id", "vector"))
    hash_ordered = vectors.orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256),
        "vector",
    )
    centroids = np.array([row.vector for row in hash_ordered.take(k)], np.int64)
    blocks = build_blocks(vectors, block_rows)
    with session_settings(spark, _SMALL_BATCH_CONF):
        for _ in range(rounds if len(centroids) else 0):
            centroids = _update_centroids(blocks, centroids)
        members = materialize(_assign_clusters(blocks, centroids))
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    centroid_table = pa.table(
        {"cluster": np.arange(len(centroids)), "centroid": centroids.tolist()}
    )
    clusters = spark.createDataFrame(
        centroid_table, "cluster int, centroid array<long>"
    )
    return ClusteringResult(
        members, clusters.join(cluster_stats, "cluster", "left").fillna(0)
    )


def candidates(block: Block, centroids: np.ndarray) -> np.ndarray:
    """Return the indices of centroids that may be nearest to a vector in the block, pruning by its bounding box."""
    lower_bounds, upper_bounds = block.distance_bounds(centroids)
    candidate_ids = np.flatnonzero(lower_bounds <= upper_bounds.min())
    return candidate_ids[
        block.least_excess(centroids[candidate_ids], centroids[upper_bounds.argmin()])
        <= 0
    ]


def _nearest_centroids(block: Block, centroids: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centroid index. Products may overflow, but the final distances fit and are exact."""
    candidate_ids = candidates(block, centroids)
    points = block.points
    candidate_centroids = centroids[candidate_ids]
    distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ candidate_centroids.T
        + (candidate_centroids**2).sum(axis=1)
    )
    return candidate_ids[distances.argmin(axis=1)]


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            nearest = _nearest_centroids(block, centroids)
            distances = ((block.points - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "vec_id": block.vec_ids,
                    "cluster": nearest.astype(np.int32),
                    "distance": distances,
                }
            )

    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for block in iter_blocks(batches):
            nearest = _nearest_centroids(block, centroids)
            np.add.at(sums, nearest, block.points)
            np.add.at(sizes, nearest, 1)
        clusters, axes = np.nonzero(np.broadcast_to(sizes[:, None], sums.shape))
        yield pa.record_batch(
            {
                "cluster": clusters,
                "axis": axes,
                "sum": sums[clusters, axes],
                "size": sizes[clusters],
            }
        )

    total = F.sum(F.col("sum").cast("decimal(28,0)"))
    size = F.sum("size")
    mean = F.call_function("div", total - F.pmod(total, size), size).alias("mean")
    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "cluster long, axis long, sum long, size long"
    )
    means = partial_sums.groupBy("cluster", "axis").agg(mean).toArrow()
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated
