"""Photo indexing jobs: external folder indexing, vision model inference and smart albums."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medialytics import workspace
from medialytics.functions.logic import holds
from medialytics.functions.text import has_extension
from medialytics.jobs.photo_import import PhotoLibrary
from medialytics.operators import photo_library, photo_search
from medialytics.operators.hooks import FileHook, map_records
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.photo_exports import CONTENT_KEY
from medialytics.sources.archives import MEDIA_EXTENSIONS
from medialytics.sources.file_tree import CHECKSUM, apply_file_hook, list_files
from medialytics.sources.store import UpsertTable, publish

PHOTO_EXTENSIONS = ("jpg", "jpeg", "png", "heic")

FILE_SCHEMA = (
    "relative_path string, size_bytes bigint, modified_at timestamp, checksum string"
)
INFERENCE_SCHEMA = """
    embedding array<double>, faces array<struct<score: double, embedding: array<double>, x: int, y: int>>,
    detections array<struct<label: string, score: double, response: double>>"""
INFERENCE_COLUMNS = ("embedding", "faces", "detections")


def file_index_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of photos and videos found in an external folder."""
    return UpsertTable(spark, f"{out}/file_index", FILE_SCHEMA, ["relative_path"])


def index_folder(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Incrementally index the media files under ``root`` in place and return the full index.

    Only files with a new path, size or modification time are read. Unreadable files are written to
    ``unreadable_files`` and retried on the next run. Entries for missing files are retained, because
    an unmounted disk is indistinguishable from an empty one.
    """
    table = file_index_table(spark, out)
    media_files = list_files(spark, root).filter(
        has_extension("relative_path", MEDIA_EXTENSIONS)
    )
    changed = media_files.join(
        table.read(), ["relative_path", "size_bytes", "modified_at"], "left_anti"
    )
    hashed = workspace.materialize(apply_file_hook(changed, CHECKSUM))
    table.upsert(hashed.filter(F.col("error").isNull()))
    publish(
        hashed.filter(F.col("error").isNotNull()).select("relative_path", "error"),
        f"{out}/unreadable_files",
    )
    return table.read()


class ImageAnalyser(Protocol):
    """Interface for loaded vision models. Each method takes one image file's bytes and may raise on invalid input."""

    def embed(self, image: bytes) -> list[float]:
        """Return the image's search embedding."""

    def detect_faces(self, image: bytes) -> list[dict]:
        """Return each face's ``score`` and ``embedding``, and optionally ``x`` and ``y`` of its top-left pixel."""

    def detect_objects(self, image: bytes) -> list[dict]:
        """Return each object's ``label`` and ``score``, and optionally the model's raw ``response``."""


@dataclass(frozen=True)
class VisionModels:
    """A ``load`` function that loads the models inside a task, and the ``version`` their results are stored under.

    By default, input files are selected by photo extension. For models that support a single format, set ``signature``
    to its magic bytes: they then receive every file regardless of name, but only the first chunk of other formats.
    """

    version: str
    load: Callable[[], ImageAnalyser]
    signature: bytes = b""


def inference_results_table(library: PhotoLibrary) -> UpsertTable:
    """Return the table of inference results and errors, keyed by file checksum and model version."""
    schema = f"checksum string, model_version string, {INFERENCE_SCHEMA}, error string"
    return UpsertTable(
        library.spark, f"{library.path}/findings", schema, ["checksum", "model_version"]
    )


def index_content(
    library: PhotoLibrary, models: VisionModels, only: Column | None = None
) -> DataFrame:
    """Run inference on unprocessed imported photos and upsert the results into the assets table.

    Each file is analysed once per model version, even if several assets share it, and failures are retried
    on the next run. Returns the photos processed in this run, with their results or error. The optional
    ``only`` predicate defers non-matching assets to a later run.
    """
    table = inference_results_table(library)
    is_current_version = F.col("model_version") == models.version
    succeeded = F.col("error").isNull()
    is_eligible = has_extension("file_name", PHOTO_EXTENSIONS) | bool(models.signature)
    photos = library.imported().filter(
        is_eligible & ~holds(is_current_version) & (True if only is None else only)
    )
    photos = workspace.materialize(photos.drop("model_version", *INFERENCE_COLUMNS))

    analysed = table.read(is_current_version).filter(succeeded)
    pending = (
        photos.select("checksum").distinct().join(analysed, "checksum", "left_anti")
    )
    table.upsert(
        _run_inference(
            library.read_files(workspace.materialize(pending), models.signature), models
        )
    )

    indexed = lookup_join(photos, table.read(is_current_version), ["checksum"])
    library.assets.upsert(
        indexed.filter(succeeded).to(StructType.fromDDL(library.assets.schema))
    )
    return indexed.select(
        "asset_id",
        "owner_id",
        "file_name",
        "checksum",
        "model_version",
        *INFERENCE_COLUMNS,
        "error",
    )


def read_inference_results(library: PhotoLibrary, model_version: str) -> DataFrame:
    """Return a model version's result or error per owner and imported file, with the file's lowest ``asset_id``."""
    files = (
        library.imported()
        .groupBy(*CONTENT_KEY)
        .agg(F.min("asset_id").alias("asset_id"))
    )
    return lookup_join(
        files,
        inference_results_table(library).read(F.col("model_version") == model_version),
        ["checksum"],
        "inner",
    )


def search_library(
    library: PhotoLibrary, viewers: DataFrame, model_version: str, k: int = 10
) -> DataFrame:
    """Return two rankings for each saved text search, kept separate because they use different models.

    ``existing`` photos are ranked by embedding similarity, and ``imported`` photos by their detected labels.
    """
    assets = library.assets.read()
    semantic_hits = photo_search.semantic_search(assets, viewers, k).withColumnRenamed(
        "similarity", "score"
    )
    labels = read_inference_results(library, model_version).select(
        *CONTENT_KEY, F.inline("detections")
    )
    rankings = {
        "existing": lookup_join(
            semantic_hits, assets.select("asset_id", "checksum"), ["asset_id"]
        ),
        "imported": photo_search.search_by_label(
            labels.withColumn("score", F.coalesce("response", "score")), viewers, k
        ),
    }
    return union_by_name(
        hits.select(
            *photo_search.SEARCH_KEY,
            F.lit(origin).alias("origin"),
            "place",
            "checksum",
            "score",
        )
        for origin, hits in rankings.items()
    )


def build_smart_albums(
    assets: DataFrame, out: str, min_score: float = 0.7, min_assets: int = 3
) -> DataFrame:
    """Write ``smart_albums`` and ``smart_album_members``, and return the albums."""
    with workspace.cached(
        photo_library.build_album_memberships(assets, min_score)
    ) as memberships:
        albums = publish(
            photo_library.smart_albums(memberships, min_assets), f"{out}/smart_albums"
        )
        publish(
            lookup_join(memberships, albums, ["owner_id", "label"], "left_semi"),
            f"{out}/smart_album_members",
        )
    return albums


def _run_inference(files: DataFrame, models: VisionModels) -> DataFrame:
    def analyse_image(file: BinaryIO, analyser: ImageAnalyser) -> dict:
        image = file.read()
        return {
            "embedding": analyser.embed(image),
            "faces": analyser.detect_faces(image),
            "detections": analyser.detect_objects(image),
        }

    hook = FileHook(analyse_image, INFERENCE_SCHEMA)
    run_hook = hook.guarded()

    def analyse_partition(rows: Iterator[dict]) -> Iterator[dict]:
        analyser = None
        for row in rows:
            # Load once per task, outside the hook's error handling: a model load failure must fail the job.
            analyser = analyser or models.load()
            yield {"checksum": row["checksum"]} | run_hook(
                partial(io.BytesIO, row["content"]), analyser
            )

    results = map_records(
        files, analyse_partition, f"checksum string, {hook.result_columns}"
    )
    return results.withColumn("model_version", F.lit(models.version))
