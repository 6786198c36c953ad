"""Tests for folder imports, thumbnails and vision filters. All images, including corrupt ones, are synthetic."""

import hashlib
import struct
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from medialytics.jobs import photo_import, thumbnails
from medialytics.jobs.photo_import import PhotoLibrary
from medialytics.plans.photos import queries
from medialytics.sources import archives
from medialytics.sources.png import SIGNATURE, decode_png, encode_png
from medialytics.sources.store import read_published
from tests.support import (
    at,
    read_raw_rows,
    collect_records,
    count_stored_rows,
    values,
    write_files,
    write_tables,
)

PALETTE = np.random.default_rng(0).integers(0, 256, (256, 3), np.uint8)
# Adam7 interlacing pass number for each pixel in an 8x8 block.
ADAM7_PASS_GRID = np.array(
    [
        [int(n) for n in row]
        for row in "16462646 77777777 56565656 77777777 36463646".split()
    ]
)
ADAM7_PASS_GRID = ADAM7_PASS_GRID[[0, 1, 2, 3, 4, 1, 2, 3]]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def filtered(samples: np.ndarray) -> bytes:
    """Encode scanlines byte by byte, cycling through the five PNG filter types, one per row."""
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    data = bytearray()
    for y in range(len(samples)):
        data.append(y % 5)
        for x, channel in np.ndindex(samples.shape[1:]):
            (upper_left, above), (left, current) = padded[y : y + 2, x : x + 2, channel]
            paeth = min(
                left,
                above,
                upper_left,
                key=lambda candidate: abs(left + above - upper_left - candidate),
            )
            data.append(
                (current - [0, left, above, (left + above) // 2, paeth][y % 5]) % 256
            )
    return bytes(data)


def make_png(samples: np.ndarray, colour_type: int, interlaced: bool) -> bytes:
    height, width, channels = samples.shape
    passes = (
        ADAM7_PASS_GRID[np.ix_(np.arange(height) % 8, np.arange(width) % 8)]
        if interlaced
        else np.ones((height, width))
    )
    subimages = [
        samples[passes == n].reshape((passes == n).any(axis=1).sum(), -1, channels)
        for n in np.unique(passes)
    ]
    data = zlib.compress(b"".join(map(filtered, subimages)))
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, interlaced)
    chunks = [
        b"IHDR" + header,
        b"PLTE" + PALETTE.tobytes(),
        b"IDAT" + data[:9],
        b"IDAT" + data[9:],
        b"IEND",
    ]
    return SIGNATURE + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("colour, depth", [(0, 1), (2, 3), (3, 1), (4, 2), (6, 4)])
def test_decodes_all_colour_types_and_row_filters(colour, depth, interlaced):
    for shape in ((1, 1), (21, 3), (11, 19), (13, 1), (3, 9)):
        samples = (
            np.random.default_rng(1)
            .choice([0, 1, 2, 3, 128, 255], (*shape, depth))
            .astype(np.uint8)
        )
        expected = (
            PALETTE[samples[..., 0]]
            if colour == 3
            else samples[..., :3] if depth > 2 else samples[..., :1]
        )
        decoded = decode_png(make_png(samples, colour, interlaced))
        assert decoded.shape == (*shape, 3) and (decoded == expected).all()


def test_decodes_unfiltered_twelve_megapixel_png_within_one_second():
    image = np.tile(PALETTE[:250], (3000, 16, 1))
    content = encode_png(image)
    start_time = time.thread_time()
    decoded = decode_png(content)
    assert time.thread_time() - start_time < 1 and (decoded == image).all()


def test_decode_rejects_truncation_or_corruption_at_any_offset():
    valid_png = encode_png(PALETTE[:6].reshape(2, 3, 3))
    for offset in range(len(valid_png)):
        for corrupt_png in (
            valid_png[:offset],
            valid_png[:offset]
            + bytes([valid_png[offset] ^ 1])
            + valid_png[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="undecodable"):
                decode_png(corrupt_png)


def test_downsample_handles_partial_edge_blocks_and_rounds_half_up():
    grey = np.array([[0, 1, 255], [0, 1, 254], [9, 10, 7]], np.uint8)[..., None].repeat(
        3, axis=2
    )
    assert thumbnails.downsample_image(grey, 2)[..., 0].tolist() == [[1, 255], [10, 7]]
    assert (thumbnails.downsample_image(grey, 3) == grey).all()


def test_folder_import_assigns_actions_and_assets_and_is_idempotent(
    spark, tmp_path, out
):
    file_specs = [
        ("ana", "notes.txt", b"new"),
        ("ana", "lost.jpg", None),
        ("ana", "known.JPG", b"known"),
        ("ana", "a.png", b"new"),
        ("ana", "B.png", b"new"),
        ("ana", "B.png", b"new"),
        ("bo", "known.jpg", b"known"),
    ]
    files = [
        {
            "file_id": n,
            "owner_id": owner,
            "file_path": path,
            "modified_at": at(f"2025-01-0{n}"),
            "content": content,
        }
        for n, (owner, path, content) in enumerate(file_specs, 1)
    ]
    assets = [
        {"asset_id": n, "owner_id": "ana", "checksum": sha256(b"known")}
        for n in (40, 30)
    ]
    data_dir = write_tables(tmp_path, photo_files=files, photo_assets=assets)
    assert values(
        queries.import_photo_folder(spark, data_dir, out),
        "file_id",
        "action",
        "asset_id",
        "taken_at",
    ) == [
        (1, "ignored", None, None),
        (2, "unreadable", None, None),
        (3, "already_present", 30, None),
        (4, "duplicate_in_batch", 41, at("2025-01-05")),
        (5, "upload", 41, at("2025-01-05")),
        (6, "duplicate_in_batch", 41, at("2025-01-05")),
        (7, "upload", 42, at("2025-01-07")),
    ]
    assert values(read_published(spark, f"{out}/unreadable_files"), "file_path") == [
        "lost.jpg"
    ]
    assert "upload" not in values(
        queries.import_photo_folder(spark, data_dir, out), "action"
    )
    assert values(PhotoLibrary(spark, out).originals.read(), "content") == [
        b"known",
        b"new",
    ]


def test_directory_import_includes_empty_hidden_and_multi_chunk_files(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 4)
    files = {
        "ana/.hidden/_a.jpg": b"",
        "ana/100% é.mov": b"a longer video",
        "bo/b.heic": b"four",
    }
    library = PhotoLibrary(spark, out)
    root = write_files(tmp_path / "tree", files)
    actions_df = photo_import.import_files(
        photo_import.read_folder_files(spark, root), library
    )
    assert values(actions_df.filter("action = 'upload'"), "file_path") == [
        ".hidden/_a.jpg",
        "100% é.mov",
        "b.heic",
    ]
    assert values(library.read_files(library.imported()), "content") == sorted(
        files.values()
    )


def test_thumbnails_are_stored_once_and_regenerated_when_missing(spark, datasets, out):
    contents = [
        row["content"]
        for row in read_raw_rows(datasets["sf0.001"], "photo_files")
        if row["content"]
    ]
    originals = {sha256(content): content for content in contents}
    metadata_df = queries.generate_thumbnails(spark, datasets["sf0.001"], out)
    initial_rows = values(metadata_df, *metadata_df.columns)
    library = PhotoLibrary(spark, out)
    stored_rows = collect_records(thumbnails.thumbnails_table(library).read())
    assert {row["error"] for row in stored_rows} == {None, "undecodable"}
    for row in filter(lambda row: not row["error"], stored_rows):
        pixels = decode_png(row["content"])
        assert (
            pixels
            == thumbnails.downsample_image(decode_png(originals[row["checksum"]]), 32)
        ).all()
        assert (row["height"], row["width"], row["pixel_checksum"]) == (
            *pixels.shape[:2],
            sha256(pixels.tobytes()),
        )

    max(Path(out).glob("thumbnails/*.parquet")).unlink()
    assert (
        values(thumbnails.make_thumbnails(library), *metadata_df.columns)
        == initial_rows
    )
    assert count_stored_rows(f"{out}/thumbnails") == len(stored_rows)


def test_vision_filters_detect_patterns_at_any_position(spark, tmp_path, out):
    face, dog, cat = (
        np.random.default_rng(seed).permutation([1, -1] * 32) for seed in range(3)
    )
    image = np.full((30, 40, 3), 100, np.uint8)
    for top, left, pattern in ((1, 2, face), (20, 31, face), (11, 13, dog)):
        image[top : top + 8, left : left + 8] = np.where(pattern > 0, 255, 51).reshape(
            8, 8, 1
        )
    filter_specs = [
        ("face", None, face),
        ("object", "dog", dog),
        ("object", "cat", cat),
        ("object", "short", dog[:9]),
    ]
    filter_specs += [
        ("face", None, face),
        ("search", None, cat),
        ("search", None, dog),
        ("other", None, dog),
    ]
    filters = [
        {
            "filter_id": n,
            "kind": kind,
            "label": label,
            "bias": -15_000,
            "weights": weights.tolist(),
        }
        for n, (kind, label, weights) in enumerate(filter_specs)
    ]
    contents = {
        "a.png": encode_png(image),
        "flat.png": encode_png(image[:3]),
        "cut.png": encode_png(image)[:-1],
    }
    files = [
        {"file_id": n, "file_path": name, "content": content}
        for n, (name, content) in enumerate(contents.items())
    ]
    data_dir = write_tables(
        tmp_path,
        photo_files=[file | {"owner_id": "ana"} for file in files],
        vision_filters=filters,
    )
    indexed_df = queries.index_photo_content(spark, data_dir, out).drop("owner_id")
    assert values(
        indexed_df.withColumn("embedding", F.slice("embedding", 2, 9)),
        *indexed_df.columns,
    ) == sorted(
        [
            (
                sha256(contents["a.png"]),
                [2, 31],
                [1, 20],
                ["dog"],
                [32 * 612 - 15_000],
                [32 * 612 - 15_000],
                None,
            ),
            (sha256(contents["cut.png"]), None, None, None, None, None, "undecodable"),
            (sha256(contents["flat.png"]), [], [], [], [], [], None),
        ]
    )
    [asset] = collect_records(
        PhotoLibrary(spark, out).assets.read().filter("file_name = 'a.png'")
    )
    assert asset["embedding"][0] < 0 and asset["embedding"][1:] == [32 * 612 - 15_000]
    assert asset["detections"] == [{"label": "dog", "score": 0.8}]
