import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from medialytics.llm import maxscore, queries, vantage_trees
from medialytics.workspace import materialize
from tests.llm.corpus import embeddings
from tests.support import assert_same_rows, frame, read_raw_rows, collect_records

SPARSE_VECTORS_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(
    score_fn, vectors: dict, query_ids, k: int, sign: int = 1
) -> list[dict]:
    """Return the ``k`` lowest-scoring hits per query by exhaustive search, or the highest if ``sign`` is -1."""
    hits = []
    for query_id in query_ids:
        scored = (
            (score_fn(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        ranked = sorted(
            (sign * score, vec_id) for score, vec_id in scored if score is not None
        )
        for rank, (score, vec_id) in enumerate(ranked[:k], 1):
            hits.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": sign * score,
                }
            )
    return hits


def distance(a: list, b: list) -> float | None:
    return (
        math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))) if len(a) == len(b) else None
    )


def test_unrelaxed_search_is_exact_with_ties_duplicates_and_invalid_vectors(spark):
    grid = np.random.default_rng(0).integers(1, 12, (1500, 2)).astype(float).tolist()
    vectors = dict(
        enumerate([*grid, *[[5.0, 5.0]] * 700, [1.0, 2.0, 3.0], [1.0, 2.0, 4.0]])
    )
    vectors_df = embeddings(
        spark,
        [
            *vectors.items(),
            *INVALID_VECTORS,
            (-5, [0.0, 0.0]),
            (-6, []),
            (0, vectors[0]),
        ],
    )
    trees_df = materialize(vantage_trees.build_trees(vectors_df, shard_size=800))
    query_df = vectors_df.filter((F.col("vec_id") % 40 == 0) | (F.col("vec_id") < 0))
    hits_df = vantage_trees.find_nearest_neighbours(
        trees_df, query_df, k=20, block_size=25
    )
    assert_same_rows(
        collect_records(hits_df),
        brute_force_top_k(distance, vectors, range(0, len(vectors), 40), 20),
    )


def test_relaxed_search_reduces_comparisons_within_approximation_bound():
    points = np.random.default_rng(0).normal(size=(8000, 8))
    order, radii = vantage_trees.build_tree_layout(points)
    tree = pa.table({"vec_id": order, "vector": list(points[order]), "radius": radii})
    exact, relaxed = (
        vantage_trees.TreeSearch(tree, tree[::80], 10, relax_factor)
        for relax_factor in (1, 3)
    )
    exact_scores = exact.run()["score"].to_numpy()
    relaxed_scores = relaxed.run()["score"].to_numpy()
    assert (exact_scores <= relaxed_scores).all() and (
        relaxed_scores <= 3 * exact_scores
    ).all()
    assert relaxed.compared < exact.compared / 2 and exact.compared < 100 * len(points)


def test_recall_is_at_least_90_percent_on_sample_data(spark, datasets):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_raw_rows(datasets["sf0.1"], "embeddings")
    }
    exact_df = frame(
        spark,
        "query_id long, vec_id long",
        brute_force_top_k(distance, vectors, range(0, len(vectors), 100), 10),
    )
    assert (
        vantage_trees.recall(
            queries.nearest_embeddings(spark, datasets["sf0.1"]), exact_df
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "spectrum",
    [[1] * 4, [1] * 16, 1 / np.arange(1, 65)],
    ids=["rank 4", "rank 16", "decaying"],
)
def test_recall_is_at_least_90_percent_on_structured_vectors(spark, tmp_path, spectrum):
    rng = np.random.default_rng(0)
    points = np.float32(
        (rng.normal(size=(10_000, len(spectrum))) * spectrum)
        @ rng.normal(size=(len(spectrum), 64))
    )
    pq.write_table(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)}),
        tmp_path / "embeddings.parquet",
    )
    ground_truth = {
        n: np.linalg.norm(points - points[n], axis=1).argsort()[1:11]
        for n in range(0, len(points), 100)
    }
    hits = collect_records(queries.nearest_embeddings(spark, str(tmp_path)))
    assert sum(
        hit["vec_id"] in ground_truth[hit["query_id"]] for hit in hits
    ) >= 0.9 * 10 * len(ground_truth)


def test_sparse_search_is_exact_with_negative_weights_and_ties(spark):
    rng = np.random.default_rng(0)
    vectors = {
        vec_id: {
            int(term): int(rng.integers(-4, 9))
            for term in rng.zipf(1.3, rng.integers(0, 9))
        }
        for vec_id in range(900)
    }
    vectors |= {900: {1: -5}, 910: {-77: 3}, 920: {}}
    rows = [
        {"vec_id": i, "terms": list(vector), "weights": list(vector.values())}
        for i, vector in vectors.items()
    ]
    edge_cases = [
        rows[0],
        {"vec_id": 930},
        {"vec_id": 940, "terms": [1], "weights": [None]},
        {"terms": [1], "weights": [9]},
    ]
    vectors_df = frame(
        spark,
        SPARSE_VECTORS_SCHEMA,
        [*rows, *edge_cases, {"vec_id": 950, "terms": [1, 1], "weights": [50, 50]}],
    )
    postings_df = materialize(maxscore.build_postings(vectors_df, shard_size=300))
    hits_df = maxscore.search_top_k(
        postings_df, vectors_df.filter(F.col("vec_id") % 10 == 0), k=4, block_size=40
    )

    def inner_product(a: dict, b: dict) -> int:
        return sum(weight * b.get(term, 0) for term, weight in a.items())

    assert_same_rows(
        collect_records(hits_df),
        brute_force_top_k(inner_product, vectors, range(0, 930, 10), 4, -1),
    )


def test_long_low_weight_posting_list_is_probed_not_traversed(spark):
    vectors = {i: {0: 1, 1: i} if i % 100 == 0 else {0: 1} for i in range(1, 1000)}
    rows = [
        {"vec_id": i, "terms": list(vector), "weights": list(vector.values())}
        for i, vector in vectors.items()
    ]
    [batch] = (
        maxscore.build_postings(frame(spark, SPARSE_VECTORS_SCHEMA, rows))
        .toArrow()
        .to_batches()
    )
    shard = maxscore.InvertedShard(batch)
    vec_ids, scores = shard.search(np.array([0, 1]), np.array([1, 1]), 2)
    assert (vec_ids.tolist(), scores.tolist(), shard.traversed) == (
        [900, 800],
        [901, 801],
        9,
    )


def test_quantization_rounds_down_and_keeps_zero_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, [0.0, 0.0]), (2, [-1.0, 1.0]), *INVALID_VECTORS]
    vectors_df = maxscore.quantize(embeddings(spark, rows), 256)
    hits_df = maxscore.search_top_k(
        maxscore.build_postings(vectors_df), vectors_df.filter("vec_id <= 0"), k=5
    )
    assert sorted(tuple(row.values()) for row in collect_records(hits_df)) == [
        (0, 1, 1, 0),
        (0, 2, 2, -128 * 256 - 256),
    ]


def test_raises_when_scores_would_overflow(spark):
    vectors_df = maxscore.quantize(embeddings(spark, [(0, [1e9]), (1, [1e9])]), 256)
    with pytest.raises(PythonException, match="too large"):
        maxscore.search_top_k(
            maxscore.build_postings(vectors_df), vectors_df, k=1
        ).collect()


def test_empty_index_or_query_set_returns_no_hits(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [(0, [1.0])])
    for vectors_df, query_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert (
            collect_records(
                vantage_trees.find_nearest_neighbours(
                    vantage_trees.build_trees(vectors_df), query_df, k=3
                )
            )
            == []
        )
        postings_df = maxscore.build_postings(maxscore.quantize(vectors_df, 256))
        assert (
            collect_records(
                maxscore.search_top_k(
                    postings_df, maxscore.quantize(query_df, 256), k=3
                )
            )
            == []
        )
