"""Connected components of an undirected graph given as ``left`` and ``right`` node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.operators.joins import lookup_join
from medialytics.workspace import materialize

_EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which need a logarithmic
    number of passes and only ever aggregate a node's neighbours. After each pass, tasks contract their
    local edges, so components contained in a single partition converge immediately.
    """
    stars = materialize(
        _contract_local_edges(
            edges.select(F.col("left").alias("node"), F.col("right").alias("root"))
        )
    )
    while not _is_star_forest(stars):
        stars = materialize(
            _contract_local_edges(_small_star(materialize(_large_star(stars))))
        )
    return stars


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with their component's minimum node. The edges must fit in one task."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return labels


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, in bounded chunks, preserving connectivity."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in table.columns]),
            return_inverse=True,
        )
        roots = label_components(len(nodes), *np.split(endpoints, 2))
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.RecordBatch.from_pydict(
            {"node": nodes[leaves], "root": nodes[roots[leaves]]}, table.schema
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_CONTRACTION:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("degree") > 1)).isEmpty()


def _with_min_root(edges: DataFrame, join_key: str) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_roots, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its minimum neighbour. Edges point from larger to smaller."""
    return (
        _with_min_root(edges, "root")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to its minimum neighbour."""
    relinked = _with_min_root(edges, "node").select(
        F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
    )
    return relinked.filter(F.col("node") != F.col("root")).distinct()
