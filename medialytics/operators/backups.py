"""Backup file selection, mirror planning and archive retention."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of, first_match
from medialytics.functions.paths import matches_components
from medialytics.functions.times import SECOND, time_bucket_index
from medialytics.operators.ranking import number_rows

# Configuration files and directories to back up, and the large or disposable paths to exclude from them.
CONFIGURATION_ROOTS = ("services/", "scripts/", ".env", "README.md")
CONFIGURATION_EXCLUDES = (
    "backups",
    ".git",
    "services/*/data",
    "services/*/downloads",
    "services/*/config/cache",
    "services/*/config/logs",
)

# Folders that the photo service can rebuild from the originals.
REGENERABLE_FOLDERS = ("thumbs/", "encoded-video/")


def select_configuration(
    entries: DataFrame,
    roots: Sequence[str] = CONFIGURATION_ROOTS,
    excludes: Sequence[str] = CONFIGURATION_EXCLUDES,
) -> DataFrame:
    """Return non-excluded entries that match a root: by prefix if it ends with a slash, otherwise exactly."""
    path = F.col("relative_path")
    matches_root = any_of(
        path.startswith(root) if root.endswith("/") else path == root for root in roots
    )
    return entries.filter(matches_root & ~matches_components(path, excludes))


def mirror_plan(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Diff two file trees by size and mtime in whole seconds, since mirrors often lack sub-second precision."""

    def select_fingerprints(entries: DataFrame, alias: str) -> DataFrame:
        fingerprint = F.struct(
            "size_bytes", time_bucket_index("modified_at", SECOND).alias("second")
        )
        return entries.select("relative_path", fingerprint.alias(alias))

    src, dst = F.col("source"), F.col("backup")
    status = first_match(
        {"new": dst.isNull(), "backup_only": src.isNull(), "same": src == dst},
        "changed",
    )
    joined = select_fingerprints(source, "source").join(
        select_fingerprints(backup, "backup"), "relative_path", "full"
    )
    return joined.withColumn("status", status).select(
        "relative_path",
        "status",
        F.when(F.col("status").isin("new", "changed"), src["size_bytes"])
        .otherwise(0)
        .alias("bytes_to_copy"),
        any_of(
            F.col("relative_path").startswith(folder) for folder in REGENERABLE_FOLDERS
        ).alias("regenerable"),
    )


def rank_archives(listing: DataFrame, root: str, keep_last: int = 7) -> DataFrame:
    """Rank ``SERIES/SERIES-config-*.tar.gz`` per series, newest first, flagging ranks past ``keep_last`` as expired."""
    pattern = rf"\A{re.escape(root)}([^/]+)/\1-config-[^/]*\.tar\.gz\z"
    path = F.col("file_path")
    archives = (
        listing.filter(
            (F.col("kind") == "file") & path.startswith(root) & path.rlike(pattern)
        )
        .select(
            "file_path",
            F.regexp_extract(path, pattern, 1).alias("series"),
            "modified_at",
            "size_bytes",
        )
        .distinct()
    )
    ranked = number_rows(
        archives, ["series"], [F.desc("modified_at"), "file_path"], "age_rank"
    )
    return ranked.withColumns(
        {
            "age_rank": F.col("age_rank").cast("int"),
            "expired": F.col("age_rank") > keep_last,
        }
    )
