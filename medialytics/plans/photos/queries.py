"""Queries on photo exports and the photo library."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.times import DAY
from medialytics.functions.vectors import PHOTO_DIMENSIONS
from medialytics.jobs import photo_groups, photo_import, photo_index, thumbnails
from medialytics.learning.picture_filters import build_filter_models
from medialytics.learning.vector_index import VectorIndex
from medialytics.operators import duplicates, faces, photo_library, photo_search
from medialytics.operators import photo_exports as exports
from medialytics.operators.hooks import MEDIA_CHECK, FileHook
from medialytics.operators.joins import union_by_name
from medialytics.plans.inputs import NIGHTLY_RUN, photo_assets
from medialytics.sources.archives import scan_entries
from medialytics.sources.snapshots import SnapshotStore
from medialytics.sources.tables import read_table
from medialytics.workspace import make_unique_folder_uri

YEAR_2024 = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))
IMPORT_STARTS = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 7, 1, tzinfo=UTC))
# Restore test schedule: two nightly runs, with the second repeated to simulate a retry after a failure.
SNAPSHOT_RUN_TIMES = (NIGHTLY_RUN, NIGHTLY_RUN + DAY, NIGHTLY_RUN + DAY)


def unpack_photo_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unpack zipped exports into member rows with kind and checksum, quarantining unreadable entries."""
    members = photo_import.unpack(
        _read_archives(spark, data_dir), out or make_unique_folder_uri(spark, "unpack")
    )
    return members.select(
        *exports.MEMBER_KEY,
        "archive_id",
        "kind",
        "size_bytes",
        "modified_at",
        "checksum",
    )


def attach_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each exported photo or video with the capture time and location from its JSON sidecar."""
    metadata_columns = (
        "checksum",
        "sidecar_state",
        "taken_at",
        "time_source",
        "lat",
        "lon",
    )
    return _load_media_with_sidecars(spark, data_dir).select(
        *exports.MEMBER_KEY, *metadata_columns
    )


def albums_from_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive albums from the export folders, with their size and date range."""
    return exports.albums_from_folders(_load_media_with_sidecars(spark, data_dir))


def merge_export_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate files across each owner's exports and list each file's source accounts."""
    members = exports.get_readable_members(
        scan_entries(_read_archives(spark, data_dir))
    )
    return exports.merge_accounts(exports.filter_media_members(members))


def check_media_integrity(
    spark: SparkSession, data_dir: str, check: FileHook = MEDIA_CHECK
) -> DataFrame:
    """Run ``check`` on every exported media file, recording failures as per-file errors."""
    members = exports.get_readable_members(
        scan_entries(_read_archives(spark, data_dir), check)
    )
    return exports.filter_media_members(members).select(
        *exports.MEMBER_KEY, *check.result_names
    )


def photo_import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exported files an import would upload and which it would skip as duplicates."""
    members = photo_import.unpack(_read_archives(spark, data_dir))
    plan = exports.build_import_plan(
        exports.filter_media_members(members), photo_assets(spark, data_dir)
    )
    return plan.select(*exports.MEMBER_KEY, "checksum", "action", "existing_asset_id")


def import_photo_exports(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    dry_run: bool = False,
    create_albums: bool = True,
    skip_duplicates: bool = True,
) -> DataFrame:
    """Import all exports into a library seeded with the existing assets.

    Return the library contents, or the planned actions if ``dry_run`` is set.
    """
    library = _load_library(spark, data_dir, out)
    actions = photo_import.import_exports(
        _read_archives(spark, data_dir),
        library,
        dry_run,
        create_albums,
        skip_duplicates,
    )
    return actions if dry_run else library.contents()


def import_photo_folder(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import each owner's folder of photos and videos, skipping files already in the library."""
    files = photo_import.stage_table_files(read_table(spark, data_dir, "photo_files"))
    return photo_import.import_files(files, _load_library(spark, data_dir, out))


def generate_thumbnails(
    spark: SparkSession, data_dir: str, out: str | None = None, size_limit: int = 32
) -> DataFrame:
    """Import the owners' folders, then store thumbnails for new photos and regenerate missing thumbnails."""
    library = _load_library(spark, data_dir, out)
    import_photo_folder(spark, data_dir, library.path)
    return thumbnails.make_thumbnails(library, size_limit)


def index_photo_content(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import exports and folders, then store the faces, objects and search embedding of every new photo."""
    library = _load_library_after_import(spark, data_dir, out)
    models = _load_models(spark, data_dir)
    photo_index.index_content(library, models)
    return photo_index.read_inference_results(library, models.version).select(
        *exports.CONTENT_KEY,
        F.col("faces.x").alias("face_x"),
        F.col("faces.y").alias("face_y"),
        F.col("detections.label").alias("labels"),
        F.col("detections.response").cast("array<bigint>").alias("label_scores"),
        F.col("embedding").cast("array<bigint>"),
        "error",
    )


def search_after_import(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 10
) -> DataFrame:
    """Import and index new photos, then run each saved text search against both existing and new photos."""
    library = _load_library_after_import(spark, data_dir, out)
    models = _load_models(spark, data_dir)
    photo_index.index_content(library, models)
    return photo_index.search_library(
        library, _read_viewers(spark, data_dir), models.version, limit
    )


def recognise_new_faces(
    spark: SparkSession, data_dir: str, out: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Index new photos in batches and incrementally add their faces to each owner's stored face clusters."""
    library = _load_library_after_import(spark, data_dir, out)
    models = _load_models(spark, data_dir)
    checksum_bucket = F.floor(
        F.conv(F.substring("checksum", 1, 4), 16, 10).cast("int") * num_batches / 16**4
    )
    for batch_id in range(num_batches):
        photo_index.index_content(library, models, only=checksum_bucket == batch_id)
        photos = photo_index.read_inference_results(library, models.version).filter(
            checksum_bucket == batch_id
        )
        photo_groups.recognise_faces(photos, library.path, models.version)
    people = photo_groups.people_table(spark, library.path, models.version).read()
    return people.select(
        *exports.CONTENT_KEY,
        "face_no",
        F.col("embedding").cast("array<bigint>"),
        "person_id",
    )


def snapshot_photo_database(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_times: Sequence[datetime] = SNAPSHOT_RUN_TIMES,
) -> DataFrame:
    """Take a verified snapshot of the photo database for each run, and return the rows restored from each snapshot."""
    snapshots = SnapshotStore(spark, out or make_unique_folder_uri(spark, "snapshots"))
    for taken_at in run_times:
        snapshots.take(photo_assets(spark, data_dir), taken_at)
    restored_assets = union_by_name(
        snapshots.restore(name).withColumn("snapshot", F.lit(name))
        for name in snapshots.names()
    )
    return restored_assets.select(
        *(
            "snapshot",
            "asset_id",
            "owner_id",
            "file_name",
            "checksum",
            "taken_at",
            "albums",
        ),
        F.array_size("embedding").alias("embedding_size"),
        F.array_size("faces").alias("face_count"),
        F.array_size("detections").alias("detection_count"),
    )


def filter_assets(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = YEAR_2024,
    latitudes: tuple[float, float] = (-10.0, 60.0),
    longitudes: tuple[float, float] = (-30.0, 90.0),
) -> DataFrame:
    """Return the photos captured within a time range and geographic bounding box."""
    return photo_library.filter_assets(
        photo_assets(spark, data_dir), period, latitudes, longitudes
    )


def asset_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's photos by day, month and year."""
    return photo_library.build_timeline(photo_assets(spark, data_dir))


def asset_map_cells(
    spark: SparkSession, data_dir: str, cell_degrees: float = 0.5
) -> DataFrame:
    """Count each owner's photos by map grid cell."""
    return photo_library.count_assets_by_map_cell(
        photo_assets(spark, data_dir), cell_degrees
    )


def smart_albums(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a smart album for each owner and object label detected with high confidence in enough photos."""
    return photo_index.build_smart_albums(
        photo_assets(spark, data_dir),
        out or make_unique_folder_uri(spark, "smart-albums"),
    )


def object_search(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = ("car", "dog"),
    limit: int = 10,
) -> DataFrame:
    """Return each owner's top-ranked photos that match all the requested object labels."""
    return photo_library.object_search(photo_assets(spark, data_dir), labels, limit)


def semantic_search(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Run each saved text search against that user's own photos using exact nearest-neighbour search."""
    return photo_search.semantic_search(
        photo_assets(spark, data_dir), _read_viewers(spark, data_dir), limit
    )


def face_search(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7, limit: int = 20
) -> DataFrame:
    """Search each user's photos for matches to the faces they selected."""
    return photo_search.face_search(
        photo_assets(spark, data_dir),
        _read_viewers(spark, data_dir),
        min_similarity,
        limit,
    )


def indexed_semantic_search(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 10
) -> DataFrame:
    """Build a vector index of all owners' photos and run every saved text search against it."""
    searches = photo_search.get_saved_searches(
        _read_viewers(spark, data_dir), "text", PHOTO_DIMENSIONS
    )
    index = VectorIndex(spark, out or make_unique_folder_uri(spark, "vector-index"))
    index.build(photo_search.get_photo_embeddings(photo_assets(spark, data_dir)))
    return index.search(searches, limit).select(
        *photo_search.SEARCH_KEY, "asset_id", "place", "similarity"
    )


def visible_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos each user can access as owner or through partner, album or link sharing."""
    return photo_library.visible_assets(
        photo_assets(spark, data_dir), _read_viewers(spark, data_dir)
    )


def near_duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate photo pairs in each owner's library."""
    return duplicates.find_near_duplicates(photo_assets(spark, data_dir))


def duplicate_photo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate photos into connected components of the similarity graph."""
    return duplicates.assign_duplicate_groups(photo_assets(spark, data_dir))


def flag_import_duplicates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    import_starts: Sequence[datetime] = IMPORT_STARTS,
) -> DataFrame:
    """Load photos by import batch, flagging duplicates of earlier photos and updating the stored duplicate groups."""
    out = out or make_unique_folder_uri(spark, "duplicates")
    assets = photo_assets(spark, data_dir)
    batch_id_col = sum(
        ((F.col("modified_at") >= start).cast("int") for start in import_starts),
        F.lit(1),
    )
    for batch_id in range(1, len(import_starts) + 2):
        photo_groups.flag_duplicates(
            assets.filter(batch_id_col == batch_id), batch_id, out
        )
    return photo_groups.duplicate_flags_table(spark, out).read().drop("checksum")


def group_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each owner's detected faces by person."""
    return faces.group_faces(photo_assets(spark, data_dir))


def _load_library(
    spark: SparkSession, data_dir: str, out: str | None
) -> photo_import.PhotoLibrary:
    library = photo_import.PhotoLibrary(
        spark, out or make_unique_folder_uri(spark, "photo-library")
    )
    library.start_from(photo_assets(spark, data_dir))
    return library


def _load_library_after_import(
    spark: SparkSession, data_dir: str, out: str | None
) -> photo_import.PhotoLibrary:
    library = _load_library(spark, data_dir, out)
    photo_import.import_exports(_read_archives(spark, data_dir), library)
    import_photo_folder(spark, data_dir, library.path)
    return library


def _load_models(spark: SparkSession, data_dir: str) -> photo_index.VisionModels:
    return build_filter_models(read_table(spark, data_dir, "vision_filters"))


def _read_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewers")


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_archives")


def _load_media_with_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.attach_sidecars(
        photo_import.unpack(_read_archives(spark, data_dir), sidecars=True)
    )
