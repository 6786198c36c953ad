"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood 1995) on a sharded inverted index.

Documents and queries are sparse vectors: a ``vec_id``, distinct integer ``terms``, and their integer
``weights``, which may be negative. Terms missing from a vector have weight zero.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.llm.arrays import to_list_array, find, from_list_array, parent_indices
from medialytics.llm.shards import (
    build_shards,
    filter_finite_vectors,
    merge_hits,
    search_shards,
)

_INDEX_SCHEMA = "shard int, vec_ids array<long>, terms array<long>, offsets array<long>, docs array<long>, weights array<long>"
_SEEDS_PER_HIT = 2


def quantize(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Quantize dense vectors to sparse form: component ``x`` at index ``i`` becomes term ``i``, weight ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    return filter_finite_vectors(vectors, column).select(
        "vec_id",
        F.transform("vector", lambda _, position: position).alias("terms"),
        F.transform("vector", lambda x: F.floor(x * scale)).alias("weights"),
    )


def build_postings(documents: DataFrame, shard_size: int = 16_384) -> DataFrame:
    """Build an inverted index that can be persisted, with one row per shard.

    Rows are dropped if they have any null in the id, terms or weights, duplicate terms, or mismatched term and
    weight counts. For duplicate ids, the row that sorts first is kept. Other columns are ignored, and empty input
    produces an empty index that returns no hits.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("vec_id").combine_chunks()
        (terms, offsets), (weights, _) = from_list_array(
            rows["terms"].chunk(0)
        ), from_list_array(rows["weights"].chunk(0))
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        arrays = {
            "vec_ids": rows["vec_id"].to_numpy(),
            "terms": unique_terms,
            "offsets": np.append(starts, len(order)),
            "docs": parent_indices(offsets)[order],
            "weights": weights[order],
        }
        return pa.table(
            {"shard": rows["shard"][:1]}
            | {name: to_list_array(a, [0, len(a)]) for name, a in arrays.items()}
        )

    return build_shards(
        _filter_valid_vectors(documents), shard_size, build_shard_index, _INDEX_SCHEMA
    )


def search_top_k(
    postings: DataFrame, queries: DataFrame, k: int, block_size: int = 512
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    Queries are validated as in :func:`build_postings` and never match their own id. A document that shares no
    term with the query scores zero. Ties are broken by lowest id. The job fails if a score could overflow.
    """

    def search_shard(
        shard: pa.Table, query_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        index = InvertedShard(*shard.to_batches())
        for block in query_blocks:
            hits = [np.empty((3, 0), np.int64)]
            for query in block.to_pylist():
                terms = np.array(query["terms"], np.int64)
                weights = np.array(query["weights"], np.int64)
                vec_ids, scores = index.search(terms, weights, k + 1)
                hits.append(
                    np.stack([np.full(len(scores), query["vec_id"]), vec_ids, scores])
                )
            yield pa.table(
                list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
            )

    shard_hits = search_shards(
        postings, _filter_valid_vectors(queries), block_size, search_shard, "long"
    )
    return merge_hits(
        shard_hits.filter(F.col("vec_id") != F.col("query_id")), F.desc("score"), k
    )


class InvertedShard:
    """The posting lists of one shard. ``traversed`` counts the postings scanned across all searches."""

    def __init__(self, row: pa.RecordBatch):
        names = ("vec_ids", "terms", "offsets", "docs", "weights")
        self._vec_ids, self._terms, self._offsets, self._docs, self._weights = (
            from_list_array(row[n])[0] for n in names
        )
        self._highest = np.maximum.reduceat(self._weights, self._offsets[:-1]).clip(
            min=0
        )
        self._lowest = np.minimum.reduceat(self._weights, self._offsets[:-1]).clip(
            max=0
        )
        self._keys = parent_indices(self._offsets) * len(self._vec_ids) + self._docs
        self.traversed = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents."""
        list_ids, weights, bounds = self._by_bound(terms, weights)
        # suffix_bounds[i] is an upper bound on the score contribution of posting lists i onward.
        suffix_bounds = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        partial_scores = np.zeros(len(self._vec_ids), np.int64)
        num_initial = -(-len(list_ids) // 3)
        self._traverse(list_ids[:num_initial], weights[:num_initial], partial_scores)
        threshold = self._threshold(list_ids, weights, partial_scores, k)
        # The remaining lists are non-essential: their combined upper bound is below the threshold.
        num_essential = max(
            num_initial, np.count_nonzero(suffix_bounds[:-1] >= threshold)
        )
        self._traverse(
            list_ids[num_initial:num_essential],
            weights[num_initial:num_essential],
            partial_scores,
        )
        threshold = max(
            threshold, self._threshold(list_ids, weights, partial_scores, k)
        )
        docs = np.flatnonzero(
            partial_scores + suffix_bounds[num_essential] >= threshold
        )
        scores = partial_scores[docs]
        for i in range(num_essential, len(list_ids)):
            scores += weights[i] * self._probe(list_ids[i], docs)
            competitive = np.flatnonzero(scores >= threshold - suffix_bounds[i + 1])
            docs = docs[competitive]
            scores = scores[competitive]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._vec_ids[docs[top_k]], scores[top_k]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's posting list ids, weights and score upper bounds, sorted by descending bound."""
        found, list_ids = find(self._terms, terms)
        weights = weights[found]
        max_weights = self._highest[list_ids]
        min_weights = self._lowest[list_ids]
        if (
            np.abs(weights * 1.0) @ np.maximum(max_weights, min_weights * -1.0)
            >= 2.0**62
        ):
            raise OverflowError("these weights are too large for exact 64-bit scores")
        bounds = np.maximum(weights * max_weights, weights * min_weights)
        order = np.argsort(-bounds, kind="stable")
        return list_ids[order], weights[order], bounds[order]

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, partial_scores: np.ndarray
    ) -> None:
        for start, stop, weight in zip(
            self._offsets[list_ids], self._offsets[list_ids + 1], weights
        ):
            docs = (
                self._docs[start:stop]
                if stop - start < len(partial_scores)
                else slice(None)
            )
            partial_scores[docs] += weight * self._weights[start:stop]
            self.traversed += stop - start

    def _probe(self, list_id: int, docs: np.ndarray) -> np.ndarray:
        """Look up the weights of ``docs`` in one posting list. A list containing every document is indexed directly."""
        start, stop = self._offsets[list_id : list_id + 2]
        if stop - start == len(self._vec_ids):
            return self._weights[start:stop][docs]
        return _lookup_weights(self._docs[start:stop], self._weights[start:stop], docs)

    def _threshold(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the ``k``-th best score by fully scoring the documents with the top partial scores."""
        num_seeds = min(_SEEDS_PER_HIT * k, len(partial_scores))
        seeds = np.sort(np.argpartition(partial_scores, -num_seeds)[-num_seeds:])
        seed_weights = _lookup_weights(
            self._keys, self._weights, list_ids[:, None] * len(partial_scores) + seeds
        )
        return np.sort(weights @ seed_weights)[-min(k, num_seeds)]


def _lookup_weights(
    keys: np.ndarray, weights: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    found, indices = find(keys, lookup_keys)
    result = np.zeros(lookup_keys.shape, np.int64)
    result[found] = weights[indices]
    return result


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"),
        *(F.col(n).cast("array<long>") for n in ("terms", "weights")),
    )
    is_complete = F.forall(F.concat("terms", "weights"), F.isnotnull) & (
        F.size("terms") == F.size("weights")
    )
    return typed.filter(
        F.isnotnull("vec_id")
        & is_complete
        & (F.array_distinct("terms") == F.col("terms"))
    )
