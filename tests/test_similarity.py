"""Tests for near-duplicate detection, face clustering and the vector index against brute-force baselines."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from medialytics.learning import vector_index
from medialytics.learning.quantiser import ProductQuantiser
from medialytics.learning.vector_index import VectorIndex
from medialytics.operators import duplicates, faces, photo_search, similarity
from medialytics.plans.photos import queries
from medialytics.sources.tables import read_table
from tests.support import (
    find_connected_components,
    frame,
    read_raw_rows,
    collect_records,
    values,
)

# Small enough that owners in the test data are split into multiple blocks, as a very large owner would be.
SMALL_BLOCK_SIZE = 24


def is_valid_vector(vector: list | None, dimensions: int) -> bool:
    return (
        bool(vector)
        and len(vector) == dimensions
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def cosine_similarity_matrix(left: list, right: list) -> np.ndarray:
    left, right = np.array(left), np.array(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def same_label_mask(labels: list) -> np.ndarray:
    codes = np.unique(labels, return_inverse=True)[1]
    return np.triu(codes[:, None] == codes[None, :], 1)


def brute_force_similar_pairs(assets: list[dict]) -> dict[tuple[int, int], float]:
    photos = sorted(
        (asset for asset in assets if is_valid_vector(asset["embedding"], 64)),
        key=lambda asset: asset["asset_id"],
    )
    scores = cosine_similarity_matrix(*[[photo["embedding"] for photo in photos]] * 2)
    pairs = np.argwhere(
        (scores >= 0.98) & same_label_mask([photo["owner_id"] for photo in photos])
    )
    return {
        (photos[a]["asset_id"], photos[b]["asset_id"]): scores[a, b] for a, b in pairs
    }


def assert_groups_match_components(pairs, assets: list[dict], groups) -> None:
    first_id_by_key = {}
    checksum_edges = [
        (
            asset["asset_id"],
            first_id_by_key.setdefault(
                (asset["owner_id"], asset["checksum"]), asset["asset_id"]
            ),
        )
        for asset in assets
    ]
    roots = find_connected_components([*pairs, *checksum_edges])
    sizes = Counter(roots.values())
    assert values(groups, "asset_id", "group_id", "group_size") == sorted(
        (node, root, sizes[root]) for node, root in roots.items()
    )


@pytest.mark.parametrize(
    "dataset, block_rows", [("odd", SMALL_BLOCK_SIZE), ("sf0.1", 64)]
)
def test_near_duplicates_and_groups_are_independent_of_block_size(
    spark, datasets, dataset, block_rows
):
    rows = read_raw_rows(datasets[dataset], "photo_assets")
    assets = read_table(spark, datasets[dataset], "photo_assets")
    small_block_settings = replace(duplicates.NEAR_DUPLICATE_LSH, block_rows=block_rows)
    expected = brute_force_similar_pairs(rows)
    actual = values(
        duplicates.find_near_duplicates(assets), "asset_a", "asset_b", "similarity"
    )
    pairs = {(a, b) for a, b, _ in actual}

    assert len(pairs) == len(actual) >= 0.99 * len(expected)
    assert all(
        cosine == pytest.approx(expected[a, b], abs=1e-12) for a, b, cosine in actual
    )
    assert {pair for pair, cosine in expected.items() if cosine > 1 - 1e-12} <= pairs
    assert values(
        duplicates.find_near_duplicates(assets, small_block_settings),
        "asset_a",
        "asset_b",
    ) == sorted(pairs)
    for settings in (duplicates.NEAR_DUPLICATE_LSH, small_block_settings):
        assert_groups_match_components(
            pairs, rows, duplicates.assign_duplicate_groups(assets, settings)
        )


def generate_burst_assets(count: int) -> list[dict]:
    """Generate one owner's assets in three equal groups: exact duplicates, a burst and a slowly drifting sequence."""
    rng = np.random.default_rng(1)
    duplicate, centre, start, direction = rng.standard_normal((4, 64))
    angles = np.linspace(0, 2, count // 3)[:, None]
    vectors = [
        *[duplicate] * (count // 3),
        *(centre + 0.03 * rng.standard_normal((count // 3, 64))),
    ]
    vectors += [*(np.cos(angles) * start + np.sin(angles) * direction)]
    return [
        {
            "asset_id": n,
            "owner_id": "ana",
            "checksum": str(n),
            "embedding": vector.tolist(),
        }
        for n, vector in enumerate(vectors)
    ]


def test_large_duplicate_groups_use_small_tiles_without_comparing_all_pairs(
    spark, monkeypatch
):
    tile_sizes = []
    apply_to_tiles = similarity.apply_to_tiles

    def record_tile_sizes(df, tile_keys, *args):
        tile_sizes.extend(values(df.groupBy(*tile_keys).count(), "count"))
        return apply_to_tiles(df, tile_keys, *args)

    monkeypatch.setattr(similarity, "apply_to_tiles", record_tile_sizes)
    assets = frame(spark, "photo_assets", generate_burst_assets(6000))
    groups = duplicates.assign_duplicate_groups(
        assets, replace(duplicates.NEAR_DUPLICATE_LSH, block_rows=64)
    )
    assert set(values(groups, "group_id", "group_size")) == {
        (0, 2000),
        (2000, 2000),
        (4000, 2000),
    }
    assert max(tile_sizes) < 4 * 64
    assert sum(size**2 for size in tile_sizes) < 6000**2 / 10


def test_all_pairs_of_many_identical_photos_are_returned(spark):
    identical_assets = frame(spark, "photo_assets", generate_burst_assets(1800)[:600])
    pairs = duplicates.find_near_duplicates(identical_assets).filter(
        "asset_a < asset_b"
    )
    assert pairs.count() == pairs.distinct().count() == 600 * 599 // 2


@pytest.mark.parametrize(
    "dataset, block_rows", [("odd", SMALL_BLOCK_SIZE), ("sf0.1", 64)]
)
def test_group_faces_clusters_similar_faces_and_separates_dissimilar_faces(
    spark, datasets, dataset, block_rows
):
    expected = [
        (asset["asset_id"], face_no, asset["owner_id"], face["embedding"])
        for asset in read_raw_rows(datasets[dataset], "photo_assets")
        for face_no, face in enumerate(asset["faces"] or [], start=1)
        if face and is_valid_vector(face["embedding"], 32)
    ]
    *expected_keys, vectors = zip(*sorted(expected))
    assets = read_table(spark, datasets[dataset], "photo_assets")
    columns = ("asset_id", "face_no", "owner_id")
    grouped = values(faces.group_faces(assets), *columns, "person_id")
    small_block_groups = faces.group_faces(
        assets.repartition(5), replace(faces.FACE_MATCH_LSH, block_rows=block_rows)
    )
    assert values(small_block_groups, *columns, "person_id") == grouped
    *actual_keys, person_ids = zip(*grouped)
    assert actual_keys == expected_keys

    scores = cosine_similarity_matrix(vectors, vectors)
    same_owner = same_label_mask(expected_keys[2])
    same_person = same_label_mask(person_ids)
    assert not (same_person & ~same_owner).any()
    assert same_person[same_owner & (scores >= 0.85)].mean() >= 0.95
    assert (scores[same_person] < 0.5).mean() <= 0.05


@pytest.mark.parametrize("population", [6, 2049])
def test_face_matches_are_transitive_regardless_of_population_size(spark, population):
    vectors = np.random.default_rng(2).standard_normal((population, 32))
    vectors[:6] = [
        [np.cos(angle), np.sin(angle), *[0] * 30]
        for angle in np.radians(30 * np.arange(6))
    ]
    rows = [
        {"asset_id": n, "owner_id": "ana", "faces": [{"embedding": vec}]}
        for n, vec in enumerate(vectors.tolist())
    ]
    chain = faces.group_faces(frame(spark, "photo_assets", rows)).filter("asset_id < 6")
    assert values(chain, "person_id") == ["0:1"] * 6


def generate_face_pairs(spark, count: int):
    """Generate one owner's face pairs at cosine similarity 0.85. No transitive match can recover a missed pair."""
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(3).standard_normal((count // 2, 32, 2))
    ).Q.transpose(2, 0, 1)
    vectors = np.stack(
        [base, 0.85 * base + (1 - 0.85**2) ** 0.5 * orthogonal], axis=1
    ).reshape(count, 32)
    points = pa.table(
        {"owner_id": ["ana"] * count, "id": range(count), "embedding": list(vectors)}
    )
    return spark.createDataFrame(points)


def test_lsh_finds_isolated_face_pairs_at_near_linear_cost(spark):
    comparisons = {}
    for count in (1 << 13, 1 << 17):
        points = generate_face_pairs(spark, count)
        bucket_sizes = np.array(
            values(
                faces.FACE_MATCH_LSH.buckets(points).groupBy("bucket").count(), "count"
            )
        )
        comparisons[count] = (bucket_sizes**2).sum()
        roots = find_connected_components(
            values(
                similarity.find_spanning_edges(points, faces.FACE_MATCH_LSH).distinct(),
                "left",
                "right",
            )
        )
        assert (
            np.mean([roots.get(n, n) == roots.get(n + 1) for n in range(0, count, 2)])
            >= 0.98
        )
    assert comparisons[1 << 17] / comparisons[1 << 13] < 16**1.25


def assert_search_precision(data_dir: str, results: list[dict]) -> None:
    photos = {
        asset["asset_id"]: asset["embedding"]
        for asset in read_raw_rows(data_dir, "photo_assets")
        if is_valid_vector(asset["embedding"], 64)
    }
    searches = {
        (viewer["user_id"], search_no): search["embedding"]
        for viewer in read_raw_rows(data_dir, "viewers")
        for search_no, search in enumerate(viewer["searches"] or [], start=1)
        if search
        and search["kind"] == "text"
        and is_valid_vector(search["embedding"], 64)
    }
    assert len(results) == 10 * len(searches) > 0
    true_positives = 0
    for search_key, scores in zip(
        searches,
        cosine_similarity_matrix(list(searches.values()), list(photos.values())),
    ):
        exact_scores, tenth_best = dict(zip(photos, scores)), np.sort(scores)[-10]
        hits = [
            hit for hit in results if (hit["user_id"], hit["search_no"]) == search_key
        ]
        hits.sort(key=lambda hit: (-hit["similarity"], hit["asset_id"]))
        assert [hit["place"] for hit in hits] == list(range(1, 11))
        assert len({hit["asset_id"] for hit in hits}) == 10
        assert all(
            hit["similarity"] == pytest.approx(exact_scores[hit["asset_id"]], abs=1e-12)
            for hit in hits
        )
        true_positives += sum(hit["similarity"] >= tenth_best - 1e-12 for hit in hits)
    assert true_positives >= 0.9 * len(results)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_indexed_search_meets_precision_target(spark, datasets, dataset):
    assert_search_precision(
        datasets[dataset],
        collect_records(queries.indexed_semantic_search(spark, datasets[dataset])),
    )


def test_persisted_index_returns_same_results_when_large_cells_are_tiled(
    spark, datasets, out, monkeypatch
):
    assets, viewers = (
        read_table(spark, datasets["odd"], name) for name in ("photo_assets", "viewers")
    )
    searches = photo_search.get_saved_searches(viewers, "text", 64)
    VectorIndex(spark, out).build(photo_search.get_photo_embeddings(assets))
    untiled = values(
        VectorIndex(spark, out).search(searches),
        "user_id",
        "search_no",
        "place",
        "asset_id",
    )

    monkeypatch.setattr(vector_index, "_VECTORS_PER_TILE", 7)
    monkeypatch.setattr(vector_index, "_SEARCHES_PER_TILE", 2)
    tiled = VectorIndex(spark, out).search(searches)
    assert_search_precision(datasets["odd"], collect_records(tiled))
    assert values(tiled, "user_id", "search_no", "place", "asset_id") == untiled


def test_recall_drops_when_too_few_cells_are_probed(spark, out):
    embeddings = np.random.default_rng(0).standard_normal((400, 16)).tolist()
    vectors = frame(
        spark,
        "photo_assets",
        [{"asset_id": n, "embedding": vec} for n, vec in enumerate(embeddings)],
    )
    searches = vectors.selectExpr(
        "'ana' AS user_id", "int(asset_id) AS search_no", "embedding AS probe"
    )
    VectorIndex(spark, out, cells=8).build(vectors)
    assert (
        VectorIndex(spark, out, probes=1).recall(searches)
        < VectorIndex(spark, out, probes=8).recall(searches)
        == 1
    )


def test_larger_index_maintains_recall_while_scanning_smaller_fraction(spark, out):
    rng, scanned_shares = np.random.default_rng(4), []
    centroids = rng.standard_normal((300, 64))
    for count in (2_000, 50_000):
        samples = centroids[
            rng.integers(0, 300, count + 50)
        ] + 0.8 * rng.standard_normal((count + 50, 64))
        vectors = spark.createDataFrame(
            pa.table(
                {"asset_id": range(-50, count), "embedding": list(np.float32(samples))}
            )
        )
        query_vectors = vectors.filter("asset_id < 0")
        searches = query_vectors.selectExpr(
            "'ana' AS user_id", "int(asset_id) AS search_no", "embedding AS probe"
        )
        index = VectorIndex(spark, out)
        index.build(vectors.filter("asset_id >= 0"))
        assert index.recall(searches) >= 0.9
        scanned_shares.append(index.scanned_share(searches))
    assert scanned_shares[1] < scanned_shares[0] / 1.8
    assert set(map(len, values(spark.read.parquet(f"{out}/*/vectors"), "code"))) == {16}


def test_quantiser_has_low_reconstruction_error_for_arbitrary_dimensions():
    vectors = np.random.default_rng(5).standard_normal((3000, 10))
    quantiser = ProductQuantiser.fit(vectors[:2000])
    assert (
        np.mean(
            (quantiser.decode(quantiser.encode(vectors[2000:]), 10) - vectors[2000:])
            ** 2
        )
        < 0.15
    )


def test_small_index_returns_all_photos(spark, out):
    vectors = frame(
        spark,
        "photo_assets",
        [{"asset_id": 1, "embedding": [1, 0]}, {"asset_id": 2, "embedding": [-1, 0]}],
    )
    searches = frame(
        spark,
        "user_id string, search_no int, probe array<float>",
        [{"user_id": "ana", "search_no": 1, "probe": [2, 0]}],
    )
    VectorIndex(spark, out).build(vectors)
    actual = values(
        VectorIndex(spark, out, probes=1).search(searches),
        "place",
        "asset_id",
        "similarity",
    )
    assert actual == [(1, 1, 1.0), (2, 2, -1.0)]
