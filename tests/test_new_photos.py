"""Tests for indexing, search and face recognition on newly imported sample photos against a brute-force reference."""

import hashlib
from itertools import product

import numpy as np
import pytest

from medialytics.jobs.photo_import import PhotoLibrary
from medialytics.operators.photo_search import semantic_search
from medialytics.plans.photos import queries
from medialytics.sources.png import decode_png
from medialytics.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_raw_rows,
    collect_records,
    count_stored_rows,
    values,
)
from tests.test_similarity import cosine_similarity_matrix, same_label_mask


@pytest.fixture(scope="module")
def data(datasets) -> str:
    return datasets["sf0.01"]


@pytest.fixture(scope="module")
def library(tmp_path_factory) -> str:
    """Return a library directory shared across the module, so every test after the first exercises a rerun."""
    return str(tmp_path_factory.mktemp("library"))


@pytest.fixture(scope="module")
def findings(spark, data) -> list[dict]:
    filters = sorted(
        read_raw_rows(data, "vision_filters"), key=lambda row: row["filter_id"]
    )
    valid_filters = [
        row
        for row in filters
        if len(row["weights"]) == 64 and None not in row["weights"]
    ]
    file_contents = (
        row["content"] for row in read_raw_rows(data, "photo_files") if row["content"]
    )
    content_by_checksum = {
        hashlib.sha256(content).hexdigest(): content for content in file_contents
    }
    plans = [
        queries.import_photo_folder(spark, data),
        queries.photo_import_dry_run(spark, data),
    ]
    uploads = {
        upload
        for plan in plans
        for upload in values(plan.filter("action = 'upload'"), "owner_id", "checksum")
    }
    return [
        {"owner_id": owner, "checksum": checksum}
        | reference_photo_analysis(
            content_by_checksum.get(checksum, b""), valid_filters
        )
        for owner, checksum in uploads
    ]


def reference_photo_analysis(content: bytes, filters: list[dict]) -> dict:
    try:
        intensity = decode_png(content).astype(int).sum(axis=2)
    except ValueError:
        array_fields = (
            "face_x",
            "face_y",
            "labels",
            "label_scores",
            "embedding",
            "faces",
        )
        return dict.fromkeys(array_fields) | {"error": "undecodable"}
    origins = list(product(*(range(size - 7) for size in intensity.shape)))
    windows = np.array(
        [intensity[y : y + 8, x : x + 8] for y, x in origins], float
    ).reshape(-1, 64)
    responses = [
        (row, (windows @ row["weights"]).astype(int) + row["bias"])
        for row in filters
        if origins
    ]
    face_indices = sorted(
        {
            i
            for row, scores in responses
            if row["kind"] == "face"
            for i in np.flatnonzero(scores > 0)
        }
    )
    object_scores = [
        (row["label"], scores.max())
        for row, scores in responses
        if row["kind"] == "object"
    ]
    label_scores = dict(
        sorted(
            (label, score)
            for label, score in object_scores
            if label is not None and score > 0
        )
    )
    search_responses = [
        (row["bias"], scores) for row, scores in responses if row["kind"] == "search"
    ]
    return {
        "face_x": [origins[i][1] for i in face_indices],
        "face_y": [origins[i][0] for i in face_indices],
        "labels": list(label_scores),
        "label_scores": list(map(int, label_scores.values())),
        "embedding": [int(scores.max()) for _, scores in search_responses],
        "faces": [
            [int(scores[i]) - bias for bias, scores in search_responses]
            for i in face_indices
        ],
        "error": None,
    }


def test_new_faces_are_embedded_and_clustered_by_similarity(
    spark, data, library, findings
):
    expected = [
        (photo["owner_id"], photo["checksum"], *face)
        for photo in findings
        for face in enumerate(photo["faces"] or [], 1)
    ]
    faces_df = queries.recognise_new_faces(spark, data, library)
    rows = values(faces_df, *faces_df.columns)
    assert [row[:-1] for row in rows] == sorted(expected)
    owner_ids, _, _, vectors, person_ids = zip(*rows)
    similarity = cosine_similarity_matrix(vectors, vectors)
    same_owner = same_label_mask(owner_ids)
    same_person = same_label_mask(person_ids)
    assert not (same_person & ~same_owner).any()
    assert same_person[same_owner & (similarity >= 0.85)].mean() >= 0.95
    assert (similarity[same_person] < 0.5).mean() <= 0.05


def test_photo_index_matches_sliding_window_reference(spark, data, library, findings):
    expected = [
        {name: value for name, value in photo.items() if name != "faces"}
        for photo in findings
    ]
    assert_same_rows(
        collect_records(queries.index_photo_content(spark, data, library)), expected
    )


def test_search_finds_imported_photos_by_label_and_preserves_existing_results(
    spark, data, library, findings
):
    checksums = {
        asset["asset_id"]: asset["checksum"]
        for asset in read_raw_rows(data, "photo_assets")
    }
    baseline_hits = collect_records(queries.semantic_search(spark, data))
    expected = [
        (
            hit["user_id"],
            hit["search_no"],
            "existing",
            hit["place"],
            checksums[hit["asset_id"]],
            hit["similarity"],
        )
        for hit in baseline_hits
    ]
    for viewer in read_raw_rows(data, "viewers"):
        viewer_photos = [
            photo
            for photo in findings
            if photo["owner_id"] == viewer["user_id"] and not photo["error"]
        ]
        for search_no, search in enumerate(viewer["searches"] or [], 1):
            tokens = (
                (search["phrase"] or "").lower().split(" ")
                if search and search["kind"] == "text"
                else []
            )
            scores = [
                (photo["checksum"], score)
                for photo in viewer_photos
                for label, score in zip(photo["labels"], photo["label_scores"])
                if label.lower() in tokens
            ]
            top_hits = sorted(dict(sorted(scores)).items(), key=lambda hit: -hit[1])[
                :10
            ]
            expected += [
                (viewer["user_id"], search_no, "imported", rank, *hit)
                for rank, hit in enumerate(top_hits, 1)
            ]
    hits_df = queries.search_after_import(spark, data, library)
    assert (
        values(hits_df, *hits_df.columns) == sorted(expected)
        and len(expected) > len(baseline_hits) > 0
    )
    semantic_hits_df = semantic_search(
        PhotoLibrary(spark, library).assets.read(), read_table(spark, data, "viewers")
    )
    assert_same_rows(collect_records(semantic_hits_df), baseline_hits)
    indexed_count = sum(not photo["error"] for photo in findings)
    assert (
        count_stored_rows(f"{library}/assets")
        == len(checksums) + len(findings) + indexed_count
    )
