"""Euclidean nearest-neighbour search using one vantage-point tree (Yianilos 1993) per shard.

Each tree is encoded implicitly in the row order of its shard. A subtree is a row range that starts with its
vantage point, followed by the half of the remaining points inside its ``radius`` and then the half outside,
each laid out recursively down to the leaves. The index is therefore a regular table that can be persisted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.llm.arrays import from_list_array
from medialytics.llm.shards import (
    build_shards,
    filter_finite_vectors,
    merge_hits,
    search_shards,
)

LEAF_SIZE = 64

_NO_ID = np.iinfo(np.int64).max
# Relative tolerance that keeps pruning conservative. Well above double-precision rounding error.
_PRUNING_TOLERANCE = 1e-11
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_trees(
    vectors: DataFrame, column: str = "embedding", shard_size: int = 16_384
) -> DataFrame:
    """Index all valid vectors, returning ``shard``, tree ``position``, ``vec_id``, ``vector`` and ``radius``.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Duplicate ids keep the minimum vector. Separate trees are built for each vector dimension.
    Other columns are ignored. Empty input produces an empty index that returns no matches.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        trees = []
        for rows in _group_by_dimension(shard.sort_by("vec_id")).values():
            order, radii = build_tree_layout(_to_matrix(rows))
            trees.append(rows.take(order).append_column("radius", pa.array(radii)))
        return pa.concat_tables(trees).append_column(
            "position", pa.array(np.arange(len(shard)))
        )

    schema = (
        "shard int, position long, vec_id long, vector array<double>, radius double"
    )
    return build_shards(
        _filter_valid_vectors(vectors, column), shard_size, build_shard_index, schema
    )


def find_nearest_neighbours(
    trees: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float = 1.0,
    column: str = "embedding",
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact distance).

    A branch is pruned when ``relax`` times its triangle-inequality lower bound exceeds the distance to the
    current ``k``-th neighbour. A value of 1 gives exact search, and a returned neighbour is never more than
    ``relax`` times as far away as the true neighbour of the same rank.

    ``queries`` contains ``vec_id`` and vectors, which are validated as in :func:`build_trees`. A query never
    matches its own id or a vector of a different dimension. Ties are broken by the smaller id.
    """
    if relax < 1:
        raise ValueError("relax must be 1 or more")

    def search_shard(shard: pa.Table, blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        trees_by_dim = _group_by_dimension(shard.sort_by("position"))
        for dim, query_batch in (
            group for block in blocks for group in _group_by_dimension(block).items()
        ):
            if dim in trees_by_dim:
                yield TreeSearch(trees_by_dim[dim], query_batch, k, relax).run()

    return merge_hits(
        search_shards(
            trees,
            _filter_valid_vectors(queries, column),
            block_size,
            search_shard,
            "double",
        ),
        F.asc("score"),
        k,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if there are none. Use to tune ``relax``."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order and the radius at each vantage-point position."""
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > LEAF_SIZE:
            # Use the last point: it is the farthest from the parent's vantage point, and outliers split best.
            vantage = order[stop - 1]
            others = order[start : stop - 1]
            distances = np.linalg.norm(points[others] - points[vantage], axis=1)
            distance_order = np.argsort(distances, kind="stable")
            split_idx = _get_split_index(start, stop)
            order[start:stop] = np.append(vantage, others[distance_order])
            radii[start] = distances[distance_order[split_idx - start - 1]]
            stack += [(start + 1, split_idx), (split_idx, stop)]
    return order, radii


class TreeSearch:
    """Batched k-NN search of one tree for one block of queries. ``compared`` counts distance computations."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relax: float):
        self._points = _to_matrix(tree)
        self._ids = tree["vec_id"].to_numpy()
        self._radii = tree["radius"].to_numpy()
        self._queries = _to_matrix(queries)
        self._query_ids = queries["vec_id"].to_numpy()
        self._k, self._relax = k, relax
        self._best = np.full((len(queries), k), np.inf)
        self._best_ids = np.full((len(queries), k), _NO_ID)
        self.compared = 0

    def run(self) -> pa.Table:
        """Descend to each query's leaf, then backtrack through the deferred sibling branches, nearest first."""
        all_query_idx = np.arange(len(self._queries))
        deferred = []
        self._descend(0, len(self._points), all_query_idx, deferred)
        for start, stop, query_idx, bounds in sorted(
            deferred, key=lambda branch: branch[1] - branch[0]
        ):
            self._explore(start, stop, query_idx, bounds)
        rows, ranks = np.nonzero(np.isfinite(self._best))
        return pa.table(
            [
                self._query_ids[rows],
                self._best_ids[rows, ranks],
                self._best[rows, ranks],
            ],
            schema=_HITS_SCHEMA,
        )

    def _descend(
        self, start: int, stop: int, query_idx: np.ndarray, deferred: list
    ) -> None:
        if stop - start <= LEAF_SIZE:
            self._offer(start, stop, query_idx)
        elif len(query_idx):
            for child_start, child_stop, bounds in self._branches(
                start, stop, query_idx
            ):
                deferred.append(
                    (child_start, child_stop, query_idx[bounds > 0], bounds[bounds > 0])
                )
                self._descend(child_start, child_stop, query_idx[bounds <= 0], deferred)

    def _explore(
        self, start: int, stop: int, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        is_active = bounds * self._relax <= self._best[query_idx, -1]
        query_idx = query_idx[is_active]
        bounds = bounds[is_active]
        if stop - start <= LEAF_SIZE:
            self._offer(start, stop, query_idx)
        elif len(query_idx):
            for child_start, child_stop, child_bounds in self._branches(
                start, stop, query_idx
            ):
                self._explore(
                    child_start, child_stop, query_idx, np.maximum(bounds, child_bounds)
                )

    def _branches(
        self, start: int, stop: int, query_idx: np.ndarray
    ) -> list[tuple[int, int, np.ndarray]]:
        """Visit a vantage point and return both child ranges with each query's lower bound on distance."""
        distances = np.linalg.norm(
            self._queries[query_idx] - self._points[start], axis=1
        )
        self.compared += len(query_idx)
        self._keep(query_idx, np.full(len(query_idx), start), distances)
        delta = distances - self._radii[start]
        margin = (distances + self._radii[start]) * _PRUNING_TOLERANCE
        return [
            (start + 1, _get_split_index(start, stop), delta - margin),
            (_get_split_index(start, stop), stop, -delta - margin),
        ]

    def _offer(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        """Scan a leaf: select candidate pairs with a matrix product, then compute their exact distances."""
        queries = self._queries[query_idx]
        points = self._points[start:stop]
        sq_norms = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
        self.compared += sq_norms.size
        rows, cols = np.nonzero(
            sq_norms * (1 - _PRUNING_TOLERANCE) - 2 * queries @ points.T
            <= self._best[query_idx, -1:] ** 2
        )
        self._keep(
            query_idx[rows],
            start + cols,
            np.linalg.norm(queries[rows] - points[cols], axis=1),
        )

    def _keep(
        self, query_idx: np.ndarray, positions: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge scored candidates into each query's top-k results."""
        is_candidate = (distances <= self._best[query_idx, -1]) & (
            self._ids[positions] != self._query_ids[query_idx]
        )
        if not is_candidate.any():
            return
        updated_idx = np.unique(query_idx[is_candidate])
        group_ids = np.append(np.repeat(updated_idx, self._k), query_idx[is_candidate])
        distances = np.append(self._best[updated_idx], distances[is_candidate])
        ids = np.append(self._best_ids[updated_idx], self._ids[positions[is_candidate]])
        order = np.lexsort((ids, distances, group_ids))
        top_k = order[
            np.searchsorted(group_ids[order], updated_idx)[:, None] + np.arange(self._k)
        ]
        self._best[updated_idx], self._best_ids[updated_idx] = (
            distances[top_k],
            ids[top_k],
        )


def _filter_valid_vectors(vectors: DataFrame, column: str) -> DataFrame:
    return filter_finite_vectors(vectors, column).filter(
        F.exists("vector", lambda x: x != 0)
    )


def _get_split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _group_by_dimension(table: pa.Table) -> dict[int, pa.Table]:
    dims = pc.list_value_length(table["vector"])
    return {dim: table.filter(pc.equal(dims, dim)) for dim in dims.unique().to_pylist()}


def _to_matrix(table: pa.Table) -> np.ndarray:
    return from_list_array(table["vector"].combine_chunks())[0].reshape(len(table), -1)
