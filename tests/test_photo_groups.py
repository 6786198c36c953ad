"""Tests for incremental duplicate grouping and face clustering. All embeddings are synthetic."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from medialytics.jobs.photo_groups import (
    duplicate_flags_table,
    flag_duplicates,
    people_table,
    recognise_faces,
)
from medialytics.operators import duplicates
from medialytics.operators.similarity import find_spanning_edges
from medialytics.plans.photos import queries
from medialytics.sources.store import AppendTable
from medialytics.sources.tables import read_table
from tests.streams import crash_after
from tests.support import (
    find_connected_components,
    frame,
    read_raw_rows,
    count_stored_rows,
    unreadable,
    values,
)

POINTS_SCHEMA = "owner_id string, id long, embedding array<float>, root long"


def make_vector_at_angle(degrees: float) -> list[float]:
    """Return a unit vector at the given angle. Near duplicates match within 11 degrees, faces within 36."""
    return [np.cos(np.radians(degrees)), np.sin(np.radians(degrees)), *[0.0] * 62]


def photos(spark, angles: dict[int, float], owner: str = "ana"):
    rows = [
        {"asset_id": n, "checksum": str(n), "embedding": make_vector_at_angle(angle)}
        for n, angle in angles.items()
    ]
    return frame(spark, "photo_assets", [row | {"owner_id": owner} for row in rows])


def assert_flags_match_full_recompute(
    spark, data_dir: str, flags_df, get_import_no
) -> None:
    assets = read_raw_rows(data_dir, "photo_assets")
    first_asset_by_key = {}
    edges = values(
        duplicates.find_near_duplicates(read_table(spark, data_dir, "photo_assets")),
        "asset_a",
        "asset_b",
    )
    for asset_id, *dedup_key in (
        (row["asset_id"], row["owner_id"], row["checksum"]) for row in assets
    ):
        edges += [
            (asset_id, asset_id),
            (asset_id, first_asset_by_key.setdefault(tuple(dedup_key), asset_id)),
        ]
    import_by_asset = {row["asset_id"]: get_import_no(row) for row in assets}
    final_roots, expected = find_connected_components(edges), []
    for import_no in set(import_by_asset.values()):
        roots = find_connected_components(
            edge for edge in edges if max(map(import_by_asset.get, edge)) <= import_no
        )
        min_existing_by_root = {
            roots[asset]: asset
            for asset in sorted(roots, reverse=True)
            if import_by_asset[asset] < import_no
        }
        new_assets = [asset for asset in roots if import_by_asset[asset] == import_no]
        expected += [
            (
                asset,
                import_no,
                min_existing_by_root.get(roots[asset]),
                final_roots[asset],
            )
            for asset in new_assets
        ]
    assert values(
        flags_df, "asset_id", "import_no", "duplicate_of", "group_id"
    ) == sorted(expected)
    assert any(duplicate_of is not None for _, _, duplicate_of, _ in expected)


def test_incremental_flags_match_full_recompute_after_each_import(spark, datasets):
    def get_import_no(asset: dict) -> int:
        return 1 + sum(asset["modified_at"] >= start for start in queries.IMPORT_STARTS)

    flags_df = queries.flag_import_duplicates(spark, datasets["sf0.1"])
    assert_flags_match_full_recompute(spark, datasets["sf0.1"], flags_df, get_import_no)


def test_edge_case_flags_match_full_recompute_when_lsh_buckets_are_split(
    spark, datasets, out
):
    assets_df = read_table(spark, datasets["odd"], "photo_assets")
    small_block_lsh = replace(duplicates.NEAR_DUPLICATE_LSH, block_rows=8)
    for import_no in (0, 1):
        flag_duplicates(
            assets_df.filter(f"pmod(asset_id, 2) = {import_no}"),
            import_no,
            out,
            small_block_lsh,
        )
    flags_df = duplicate_flags_table(spark, out).read()
    assert_flags_match_full_recompute(
        spark, datasets["odd"], flags_df, lambda asset: asset["asset_id"] % 2
    )


def test_new_photo_merges_two_groups_without_reading_or_writing_unrelated_data(
    spark, out
):
    other_owners_df = photos(spark, dict.fromkeys(range(100, 140), 10))
    other_owners_df = other_owners_df.withColumn(
        "owner_id", other_owners_df["checksum"]
    )
    flag_duplicates(
        photos(spark, {5: 0, 7: 20, 8: 21, 9: 90}).unionByName(other_owners_df), 1, out
    )
    files = Path(out).rglob("*.parquet")
    unrelated_files = [
        path
        for path in files
        if "ana" not in pq.ParquetFile(path).read()["owner_id"].to_pylist()
    ]
    assert len(unrelated_files) > 20
    with unreadable(unrelated_files):
        with crash_after(AppendTable, "append", InterruptedError):
            flag_duplicates(photos(spark, {6: 10}), 2, out)
        for _ in range(2):
            flag_duplicates(photos(spark, {6: 10}), 2, out)
    flags_table = duplicate_flags_table(spark, out)
    assert values(
        flags_table.read().filter("owner_id = 'ana'"),
        "asset_id",
        "duplicate_of",
        "group_id",
    ) == [(5, None, 5), (6, 5, 5), (7, None, 5), (8, None, 5), (9, None, 9)]
    assert count_stored_rows(flags_table.path) == 44 + 3


def test_existing_points_are_not_compared_with_each_other(spark):
    rows = [
        {
            "owner_id": "ana",
            "id": n,
            "embedding": make_vector_at_angle(90 * (n // 2)),
            "root": n,
        }
        for n in range(4)
    ]
    edges_df = find_spanning_edges(
        frame(spark, POINTS_SCHEMA, rows[3:]),
        duplicates.NEAR_DUPLICATE_LSH,
        earlier=frame(spark, POINTS_SCHEMA, rows[:3]),
    )
    assert values(edges_df, "left", "right") == [(2, 3)]


def test_new_faces_merge_clusters_and_zero_or_empty_embeddings_stay_singletons(
    spark, out
):
    def add_photo(asset_id: int, owner: str, *embeddings: list[float]) -> None:
        photo = {
            "asset_id": asset_id,
            "owner_id": owner,
            "faces": [{"embedding": embedding} for embedding in embeddings],
        }
        schema = "asset_id long, owner_id string, checksum string, faces array<struct<embedding: array<double>>>"
        recognise_faces(frame(spark, schema, [photo]), out, "v1")

    add_photo(
        1, "ana", make_vector_at_angle(0), make_vector_at_angle(60), [0.0] * 64, []
    )
    add_photo(2, "bo", make_vector_at_angle(0))
    for _ in range(2):
        add_photo(3, "ana", make_vector_at_angle(30), [0.0] * 64)
    assert dict(values(people_table(spark, out, "v1").read(), "id", "person_id")) == {
        "1:1": "1:1",
        "1:2": "1:1",
        "1:3": "1:3",
        "1:4": "1:4",
        "2:1": "2:1",
        "3:1": "1:1",
        "3:2": "3:2",
    }
    assert count_stored_rows(out) == 7 + 1
