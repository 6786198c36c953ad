"""Thumbnails of imported photos, stored separately from the originals."""

import hashlib
import io
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.jobs.photo_import import PhotoLibrary
from medialytics.operators.hooks import FileHook, map_records
from medialytics.operators.joins import lookup_join
from medialytics.operators.photo_exports import CONTENT_KEY
from medialytics.sources.png import SIGNATURE, decode_png, encode_png
from medialytics.sources.store import AppendTable

_PREVIEW_SCHEMA = "width int, height int, pixel_checksum string, content binary"


def thumbnails_table(library: PhotoLibrary) -> AppendTable:
    """Return the thumbnails table, which holds PNG ``content`` or an ``error`` per checksum and size limit."""
    schema = f"checksum string, size_limit int, {_PREVIEW_SCHEMA}, error string"
    return AppendTable(
        library.spark, f"{library.path}/thumbnails", schema, ["checksum", "size_limit"]
    )


def make_thumbnails(library: PhotoLibrary, size_limit: int = 32) -> DataFrame:
    """Generate missing thumbnails and return the stored thumbnail metadata for each owner's imported files.

    Decoding failures are recorded in ``error`` and do not fail the job.
    """

    def render_thumbnail(file: BinaryIO) -> dict:
        resized = downsample_image(decode_png(file.read()), size_limit)
        digest = hashlib.sha256(resized.tobytes()).hexdigest()
        return {
            "width": resized.shape[1],
            "height": len(resized),
            "pixel_checksum": digest,
            "content": encode_png(resized),
        }

    run_hook = FileHook(render_thumbnail, _PREVIEW_SCHEMA).guarded()

    def render_partition(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            yield {"checksum": file["checksum"], "size_limit": size_limit} | run_hook(
                partial(io.BytesIO, file["content"])
            )

    table = thumbnails_table(library)
    matches_size = F.col("size_limit") == size_limit
    imported = library.imported().select(*CONTENT_KEY).distinct()
    missing = lookup_join(
        imported, table.read(matches_size).select("checksum"), ["checksum"], "left_anti"
    )
    table.append(
        map_records(
            library.read_files(missing, starting_with=SIGNATURE),
            render_partition,
            table.schema,
        )
    )
    metadata = table.read(matches_size).drop("size_limit", "content")
    return lookup_join(imported, metadata, ["checksum"])


def downsample_image(pixels: np.ndarray, size_limit: int) -> np.ndarray:
    """Downsample by the smallest integer factor that fits ``size_limit``, using block means rounded half up."""
    factor = -(-max(pixels.shape[:2]) // size_limit)
    row_starts, col_starts = (np.arange(0, size, factor) for size in pixels.shape[:2])
    sums = np.add.reduceat(
        np.add.reduceat(pixels, row_starts, axis=0, dtype=np.int64), col_starts, axis=1
    )
    areas = np.outer(
        np.diff(row_starts, append=len(pixels)),
        np.diff(col_starts, append=pixels.shape[1]),
    )[..., None]
    return ((2 * sums + areas) // (2 * areas)).astype(np.uint8)
