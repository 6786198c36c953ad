"""Queries on the file listings of all disks and cloud storage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from medialytics.jobs import backups as jobs
from medialytics.operators import backups, listings, symlinks
from medialytics.plans.inputs import NIGHTLY_RUN
from medialytics.sources.tables import read_table
from medialytics.workspace import make_unique_folder_uri


def mirror_photo_library(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    source_root: str = "/data/photos/upload/",
    mirror_root: str = "/backup/photos/",
    reconcile: bool = False,
) -> DataFrame:
    """Compare the photo directory with its mirror and update the mirror's listing without propagating deletes."""
    out = out or make_unique_folder_uri(spark, "mirror")
    listing = _read_listing(spark, data_dir)
    mirror = jobs.mirror_table(spark, out)
    jobs.reconcile_mirror(
        listings.list_entries_under(listing, mirror_root), mirror, out, force=reconcile
    )
    return jobs.update_mirror(
        listings.list_entries_under(listing, source_root), mirror, out
    )


def backup_configuration(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stack_root: str = "/srv/stack/",
    roots: Sequence[str] = backups.CONFIGURATION_ROOTS,
    excludes: Sequence[str] = backups.CONFIGURATION_EXCLUDES,
    as_of: datetime = NIGHTLY_RUN,
) -> DataFrame:
    """Write a timestamped manifest of the service configuration, excluding data, caches and logs."""
    out = out or make_unique_folder_uri(spark, "configuration")
    return jobs.back_up_configuration(
        _read_listing(spark, data_dir), stack_root, as_of, out, roots, excludes
    )


def rotate_backups(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    root: str = "/data/backups/",
    keep: int = 7,
) -> DataFrame:
    """Retain the latest ``keep`` archives in each backup series and list the rest for removal."""
    return jobs.rotate_archives(
        _read_listing(spark, data_dir),
        root,
        out or make_unique_folder_uri(spark, "rotation"),
        keep,
    )


def union_cloud_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the union mount, which merges the cloud storage folders into one namespace."""
    return listings.list_mounted_files(_read_listing(spark, data_dir))


def broken_symlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken symlinks and suggest a new target for those broken by the mount path change."""
    return symlinks.broken_symlinks(_read_listing(spark, data_dir))


def resolve_symlink_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symlink chain to its final target, detecting dangling links and cycles."""
    return symlinks.resolve_chains(_read_listing(spark, data_dir))


def storage_usage(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """Compute the file count and total bytes per folder."""
    return listings.storage_usage(_read_listing(spark, data_dir), depth)


def unplayable_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that the movie manager reports as having a file but whose folder contains no playable video."""
    listing = _read_listing(spark, data_dir)
    library = read_table(spark, data_dir, "library_movies")
    return symlinks.unplayable_movies(
        library, listing, symlinks.resolve_chains(listing)
    )


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listings")
