"""Tests that face detection and linking stay efficient and exact at scale. All images and faces are synthetic."""

import numpy as np
import pytest

from medialytics.learning.picture_filters import FilterBank
from medialytics.operators.cross_polytopes import CrossPolytopeLsh
from medialytics.operators.similarity import find_spanning_edges
from medialytics.sources.png import encode_png
from tests.support import frame, values


def test_dense_face_clusters_are_linked_without_enumerating_all_pairs(spark):
    class PairLimitedLsh(CrossPolytopeLsh):
        def confirms(self, embeddings, left, right):
            if len(left) > 2 * len(embeddings):
                raise ValueError(f"{len(left)} pairs for {len(embeddings)} faces")
            return np.ones(len(left), bool)

    vectors = np.eye(8)[np.arange(300) % 3] + np.random.default_rng(0).normal(
        0, 0.02, (300, 8)
    )
    rows = [
        {"owner_id": "ana", "id": n, "embedding": vector}
        for n, vector in enumerate(vectors.tolist())
    ]
    faces_df = frame(spark, "owner_id string, id bigint, embedding array<double>", rows)
    assert values(
        find_spanning_edges(faces_df, PairLimitedLsh(0.8, 0.85)), "right", "left"
    ) == [(n, n % 3) for n in range(3, 300)]


@pytest.mark.parametrize("greatest_weight", [3, 342, 2**30])
def test_face_embedding_is_exact_across_weight_magnitudes(greatest_weight):
    rng = np.random.default_rng(0)
    pixels = rng.integers(200, 256, (9, 11, 3), np.uint8)
    weights = greatest_weight - rng.integers(0, 3, (3, 64))
    kinds = ("face", "search", "search")
    bank = FilterBank(
        [
            {"kind": kind, "label": None, "bias": 0, "weights": kernel}
            for kind, kernel in zip(kinds, weights)
        ]
    )
    intensity = pixels.astype(int).sum(axis=2)
    assert [
        (face["y"], face["x"], face["embedding"])
        for face in bank.detect_faces(encode_png(pixels))
    ] == [
        (y, x, (weights[1:] @ intensity[y : y + 8, x : x + 8].ravel()).tolist())
        for y in range(2)
        for x in range(4)
    ]
