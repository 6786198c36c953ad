"""Tests for in-place folder indexing, incremental photo inference and smart albums."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from medialytics.jobs import photo_index
from medialytics.jobs.photo_import import PhotoLibrary, import_exports
from medialytics.sources import file_tree
from medialytics.sources.store import read_published
from medialytics.workspace import get_task_count
from tests.support import at, frame, count_stored_rows, values, write_files, make_zip


def test_lists_all_files_when_traversal_is_split_across_tasks(spark, tmp_path):
    files = {
        f"{a}/{b}/_{c}": c for a in "xyz" for b in (".hidden", "deep/er") for c in "12"
    } | {"top": ""}
    listing_df = file_tree.list_files(
        spark, write_files(tmp_path, files), folders_per_visit=2
    )
    assert values(listing_df, "relative_path", "size_bytes") == sorted(
        (name, len(text)) for name, text in files.items()
    )


def test_flat_folder_metadata_reads_are_balanced_across_tasks(
    spark, tmp_path, monkeypatch
):
    root = write_files(tmp_path, {f"{i:05}.jpg": "x" for i in range(6000)})
    (tmp_path / "dead link").symlink_to("nowhere")
    (tmp_path / "link to folder").symlink_to(tmp_path)
    original_with_details = file_tree._with_details

    def tag_with_partition_id(entries):
        return (
            entry | {"size_bytes": TaskContext.get().partitionId()}
            for entry in original_with_details(entries)
        )

    monkeypatch.setattr(file_tree, "_with_details", tag_with_partition_id)
    partition_ids = [
        partition_id
        for _, partition_id in values(
            file_tree.list_files(spark, root), "relative_path", "size_bytes"
        )
    ]
    assert len(partition_ids) == 6000 and partition_ids == sorted(partition_ids)
    partition_sizes = [
        partition_ids.count(partition_id)
        for partition_id in range(get_task_count(spark))
    ]
    assert max(partition_sizes) < 3 * min(partition_sizes)


def test_file_hook_reads_paths_and_uris_and_reports_missing_files(spark, tmp_path):
    root = write_files(tmp_path, {"100% #1.jpg": "x"})
    paths = [f"{root}/100% #1.jpg", f"file://{root}/100% #1.jpg", f"{root}/gone.jpg"]
    checksums_df = file_tree.apply_file_hook(
        frame(spark, "path string", [{"path": path} for path in paths]),
        file_tree.CHECKSUM,
    )
    (missing_checksum, error), *valid_rows = values(checksums_df, "checksum", "error")
    assert valid_rows == [(hashlib.sha256(b"x").hexdigest(), None)] * 2
    assert missing_checksum is None and "No such file" in error


def test_rescan_reads_only_new_and_changed_files_without_modifying_source(
    spark, tmp_path, out
):
    root = tmp_path / "my photos"
    write_files(
        root,
        {
            "_DSC1.JPG": "a",
            "a/.b/100% é.mov": "",
            "a/edited.png": "old",
            "a/notes.txt": "x",
        },
    )
    os.utime(root / "_DSC1.JPG", (0, at("2020-02-03 04:05:06").timestamp()))
    photo_index.index_folder(spark, str(root), out)

    write_files(root, {"a/edited.png": "newer", "copy.heic": "a"})
    mtimes_before = {path: path.stat().st_mtime_ns for path in root.rglob("*")}
    index_df = photo_index.index_folder(spark, str(root), out)
    expected = {
        "_DSC1.JPG": b"a",
        "a/.b/100% é.mov": b"",
        "a/edited.png": b"newer",
        "copy.heic": b"a",
    }
    assert values(index_df, "relative_path", "checksum") == [
        (name, hashlib.sha256(content).hexdigest())
        for name, content in expected.items()
    ]
    assert values(index_df, "modified_at")[0] == at("2020-02-03 04:05:06")
    assert count_stored_rows(out) == 3 + 2
    assert {path: path.stat().st_mtime_ns for path in root.rglob("*")} == mtimes_before


def make_spy_models(version: str, call_log: Path) -> photo_index.VisionModels:
    """Build fake models that derive results from the image bytes and log each embedded image to `call_log`."""

    class SpyAnalyser:
        def embed(self, image: bytes) -> list[float]:
            with call_log.open("ab") as log_file:
                log_file.write(image + b"\n")
            return [float(len(image))]

        def detect_faces(self, image: bytes) -> list[dict]:
            if image == b"bad":
                raise ValueError("cannot decode")
            return [{"score": 0.5, "embedding": [1.0]}]

        def detect_objects(self, image: bytes) -> list[dict]:
            return [{"label": f"{image.decode()} {version}", "score": 1.0}]

    return photo_index.VisionModels(version, SpyAnalyser)


def import_files(library: PhotoLibrary, owner: str, **files: bytes) -> None:
    export = make_zip(
        (name.replace("_", "."), content) for name, content in files.items()
    )
    archive = {
        "archive_id": 1,
        "owner_id": owner,
        "export_account": "mail",
        "archive_name": "a.zip",
        "zip_bytes": export,
    }
    import_exports(frame(library.spark, "photo_archives", [archive]), library)


def test_each_new_file_is_analysed_once_per_model_version(spark, tmp_path, out):
    library = PhotoLibrary(spark, out)
    call_log = tmp_path / "calls"
    library.start_from(
        frame(
            spark,
            "photo_assets",
            [{"asset_id": 1, "file_name": "old.jpg", "embedding": [9.0]}],
        )
    )
    import_files(library, "ana", dog_jpg=b"dog", bad_png=b"bad", film_mov=b"video")
    photo_index.index_content(library, make_spy_models("v1", call_log))
    import_files(library, "bo", same_jpg=b"dog", kite_heic=b"kite")
    indexed_df = photo_index.index_content(library, make_spy_models("v1", call_log))

    assert sorted(call_log.read_text().split()) == ["bad", "bad", "dog", "kite"]
    assert values(indexed_df.dropna(subset="error"), "file_name", "error") == [
        ("bad.png", "cannot decode")
    ]
    assert dict(values(library.assets.read(), "file_name", "embedding")) == {
        "old.jpg": [9.0],
        "dog.jpg": [3.0],
        "same.jpg": [3.0],
        "kite.heic": [4.0],
        "bad.png": None,
        "film.mov": None,
    }
    photo_index.index_content(library, make_spy_models("v2", call_log))
    assert values(library.assets.read().selectExpr("inline(detections)"), "label") == [
        "dog v2",
        "dog v2",
        "kite v2",
    ]


def test_model_load_error_fails_job(spark, out):
    library = PhotoLibrary(spark, out)
    import_files(library, "ana", dog_jpg=b"dog")
    with pytest.raises(PythonException, match="FileNotFoundError"):
        photo_index.index_content(
            library, photo_index.VisionModels("v1", lambda: open(f"{out}/no weights"))
        )
    assert photo_index.inference_results_table(library).read().isEmpty()


def test_members_are_written_only_for_created_smart_albums(spark, out):
    labels_per_asset = [["Dog", "dog ", "car"], ["dog", "car"], ["dog"]]
    assets = [
        {
            "asset_id": asset_id,
            "owner_id": "ana",
            "detections": [{"label": label, "score": 0.7} for label in labels],
        }
        for asset_id, labels in enumerate(labels_per_asset)
    ]
    albums_df = photo_index.build_smart_albums(
        frame(spark, "photo_assets", assets), out
    )
    assert values(albums_df, "label", "assets", "cover_asset_id") == [("dog", 3, 0)]
    members = values(
        read_published(spark, f"{out}/smart_album_members"), "label", "asset_id"
    )
    assert members == [("dog", n) for n in range(3)]
