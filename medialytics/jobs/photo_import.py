"""Import zipped photo exports and plain folders into a stored library."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.paths import file_name
from medialytics.functions.text import has_extension
from medialytics.operators import photo_exports as exports
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.photo_exports import CONTENT_KEY, MEMBER_KEY
from medialytics.operators.ranking import first_per_key, number_rows
from medialytics.sources.archives import (
    CHUNK_SCHEMA,
    MEDIA_EXTENSIONS,
    extract_chunks,
    list_chunks,
    read_chunks,
    scan_entries,
)
from medialytics.sources.file_tree import CHECKSUM, apply_file_hook, list_files
from medialytics.sources.staging import fetch_files, stage_binary_column
from medialytics.sources.store import AppendTable, UpsertTable, publish
from medialytics.sources.tables import SCHEMAS, create_empty_df
from medialytics.workspace import exists, materialize, materialize_with_metrics

# Imported assets also record their source archive member and the version of the models that analysed them.
ASSET_SCHEMA = f"{SCHEMAS['photo_assets']}, export_account string, member_path string, model_version string"


@dataclass(frozen=True)
class PhotoLibrary:
    """The tables of a photo library, stored under one folder."""

    spark: SparkSession
    path: str

    @property
    def assets(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.path}/assets", ASSET_SCHEMA, ["asset_id"]
        )

    @property
    def originals(self) -> AppendTable:
        """The contents of imported files, deduplicated by checksum."""
        return AppendTable(
            self.spark, f"{self.path}/originals", CHUNK_SCHEMA, ["checksum", "chunk_no"]
        )

    @property
    def album_members(self) -> AppendTable:
        """The album memberships created by imports."""
        schema = "owner_id string, album string, asset_id bigint, checksum string"
        return AppendTable(
            self.spark, f"{self.path}/album_members", schema, ["asset_id", "album"]
        )

    def start_from(self, assets: DataFrame) -> None:
        """Seed a new library with existing assets. Does nothing if the assets table already exists."""
        if not self.assets.exists():
            self.add(assets)

    def add(self, assets: DataFrame) -> None:
        """Upsert assets, filling missing columns with nulls."""
        self.assets.upsert(
            union_by_name([assets, create_empty_df(self.spark, ASSET_SCHEMA)])
        )

    def imported(self) -> DataFrame:
        """Return the assets added by imports, whose file contents are therefore stored in this library."""
        return self.assets.read().filter(F.col("member_path").isNotNull())

    def contents(self) -> DataFrame:
        """Return one row per owner and checksum, with the first asset's origin, time and location, and all albums."""
        assets = self.assets.read()
        origin = (
            F.when(F.col("member_path").isNull(), "existing")
            .otherwise("imported")
            .alias("origin")
        )
        first_asset = F.min_by(F.struct(origin, "taken_at", "lat", "lon"), "asset_id")
        summary = assets.groupBy(*CONTENT_KEY).agg(
            F.count("*").alias("assets"), first_asset.alias("first")
        )
        memberships = union_by_name(
            [
                assets.select(*CONTENT_KEY, F.explode("albums").alias("album")),
                self.album_members.read(),
            ]
        )
        albums = memberships.groupBy(*CONTENT_KEY).agg(
            F.sort_array(F.collect_set("album")).alias("albums")
        )
        return summary.join(albums, list(CONTENT_KEY), "left").select(
            *CONTENT_KEY,
            "first.origin",
            "assets",
            "first.taken_at",
            "first.lat",
            "first.lon",
            F.coalesce("albums", F.array()).alias("albums"),
        )

    def read_files(self, checksums: DataFrame, starting_with: bytes = b"") -> DataFrame:
        """Return the ``checksum`` and ``content`` of the requested stored files, read with :func:`fetch_files`."""
        if not exists(self.spark, self.originals.path):
            return self.originals.read().select("checksum", "content")
        location_cols = [
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row_no"),
        ]
        chunks = self.originals.read().select(*self.originals.key, *location_cols)
        requested_chunks = lookup_join(
            chunks, checksums.select("checksum").distinct(), ["checksum"], "left_semi"
        )
        return fetch_files(requested_chunks, starting_with)


def unpack(
    archives: DataFrame, out: str | None = None, sidecars: bool = False
) -> DataFrame:
    """Scan each archive once and return its readable members. Publishes ``damaged_entries`` under ``out``, if given."""
    entries = materialize(scan_entries(archives, sidecars=sidecars))
    if out:
        publish(exports.damaged_entries(entries), f"{out}/damaged_entries")
    return exports.get_readable_members(entries)


def import_exports(
    archives: DataFrame,
    library: PhotoLibrary,
    dry_run: bool = False,
    create_albums: bool = True,
    skip_duplicates: bool = True,
) -> DataFrame:
    """Import the archives' media and return the action taken for each member.

    File contents are written first, then assets, then albums. Each step is idempotent, so an interrupted
    import can be resumed by rerunning it. If ``skip_duplicates`` is false, duplicates become separate
    assets, but each member is still imported only once. A dry run leaves the library unchanged.
    """
    members = unpack(archives, None if dry_run else library.path, sidecars=True)
    plan = materialize(
        _plan_import(
            exports.attach_sidecars(members), library.assets.read(), skip_duplicates
        )
    )
    if not dry_run:
        uploads = plan.filter(F.col("action") == "upload")
        missing_chunks = _find_missing_chunks(
            uploads, ["archive_id", "entry_no"], library
        )
        library.originals.append(extract_chunks(archives, missing_chunks))
        _add_assets(
            uploads.select(
                *MEMBER_KEY, "checksum", "modified_at", "taken_at", "lat", "lon"
            ),
            library,
        )
        verified = _verify_assets(
            plan.select(*CONTENT_KEY, exports.album_name().alias("album")).distinct(),
            library,
        )
        if create_albums:
            library.album_members.append_new(
                verified.filter(F.col("album").isNotNull())
            )
    return plan.select(*MEMBER_KEY, "checksum", "action", "existing_asset_id")


def read_folder_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files in an ``OWNER/PATH`` directory tree, including hidden and empty ones, for :func:`import_files`."""
    parts = F.split("relative_path", "/", 2)
    missing_owner_error = F.raise_error(
        F.concat("path", F.lit(" is not in an OWNER folder"))
    )
    return apply_file_hook(list_files(spark, root), CHECKSUM).withColumns(
        {
            "file_id": F.xxhash64("relative_path"),
            "owner_id": F.get(parts, 0),
            "file_path": F.coalesce(F.get(parts, 1), missing_owner_error),
            "offset": F.lit(0),
        }
    )


def stage_table_files(files: DataFrame) -> DataFrame:
    """Stage the binary content of ``photo_files`` rows for :func:`import_files`."""
    metadata_cols = {
        "checksum": F.sha2("content", 256),
        "error": F.when(F.isnull("content"), "no content"),
    }
    return stage_binary_column(files.withColumns(metadata_cols), "content")


def import_files(files: DataFrame, library: PhotoLibrary) -> DataFrame:
    """Upload each owner's new photos and videos, and return every file's ``action`` and matching asset.

    Unreadable media are listed in ``unreadable_files``. As with exports, file contents are written before
    assets, and an interrupted import can be resumed by rerunning it.
    """
    files = materialize(files)
    id_cols = ("file_id", "owner_id", "file_path")
    is_media = has_extension("file_path", MEDIA_EXTENSIONS)
    is_readable = F.col("checksum").isNotNull()
    publish(
        files.filter(is_media & ~is_readable).select(*id_cols, "error"),
        f"{library.path}/unreadable_files",
    )
    media = files.filter(is_media & is_readable)
    plan = materialize(
        exports.build_import_plan(
            media, library.assets.read(), ["file_path", "file_id"]
        )
    )
    uploads = plan.filter(F.col("action") == "upload")
    library.originals.append(
        read_chunks(_find_missing_chunks(uploads, ["file_id"], library))
    )
    renamed_cols = (
        F.col("file_path").alias("member_path"),
        F.col("modified_at").alias("taken_at"),
    )
    _add_assets(
        uploads.select("owner_id", *renamed_cols, "checksum", "modified_at"), library
    )
    skip_reason = F.when(is_media, "unreadable").otherwise("ignored")
    skipped = files.filter(~(is_media & is_readable)).withColumn("action", skip_reason)
    results = union_by_name([_verify_assets(plan, library), skipped])
    return results.select(*id_cols, "checksum", "action", "asset_id", "taken_at")


def _plan_import(
    media: DataFrame, assets: DataFrame, skip_duplicates: bool
) -> DataFrame:
    plan = exports.build_import_plan(media, assets)
    if skip_duplicates:
        return plan
    imported = assets.select(
        *MEMBER_KEY, "checksum", F.lit("already_present").alias("action")
    )
    return (
        plan.drop("action")
        .join(imported, [*MEMBER_KEY, "checksum"], "left")
        .fillna({"action": "upload"})
    )


def _verify_assets(media: DataFrame, library: PhotoLibrary) -> DataFrame:
    """Add ``asset_id`` and ``taken_at`` from each file's first stored asset. Raises if any file has no asset."""
    first_asset = F.min(F.struct("asset_id", "taken_at")).alias("first")
    assets = (
        library.assets.read()
        .groupBy(*CONTENT_KEY)
        .agg(first_asset)
        .select(*CONTENT_KEY, "first.*")
    )
    joined, metrics = materialize_with_metrics(
        lookup_join(media, assets, CONTENT_KEY),
        missing=F.count_if(F.isnull("asset_id")),
    )
    if metrics["missing"]:
        raise RuntimeError(f"{metrics['missing']} files did not reach {library.path}")
    return joined


def _find_missing_chunks(
    uploads: DataFrame, order_by: list[str], library: PhotoLibrary
) -> DataFrame:
    """Find the chunks not yet stored, using only metadata so that file contents are never shuffled."""
    unique_files = first_per_key(uploads, ["checksum"], order_by)
    return list_chunks(unique_files).join(
        library.originals.read(), ["checksum", "chunk_no"], "left_anti"
    )


def _add_assets(new_assets: DataFrame, library: PhotoLibrary) -> None:
    """Insert assets with new sequential IDs, assigned by sorting on all input columns."""
    max_id = library.assets.read().agg(F.max("asset_id")).first()[0] or 0
    numbered = number_rows(new_assets, [], new_assets.columns, "asset_id")
    library.add(
        numbered.withColumns(
            {
                "asset_id": F.col("asset_id") + max_id,
                "file_name": file_name("member_path"),
            }
        )
    )
