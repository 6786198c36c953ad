"""Analytics over the file listing of all disks: cloud mount contents and storage usage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of, first_match
from medialytics.functions.numbers import readable_size
from medialytics.functions.paths import strip_prefix, parent_folder


@dataclass(frozen=True)
class CloudMount:
    """A union mount of cloud storage folders. Earlier folders take precedence on path conflicts."""

    mount_point: str = "/data/cloud/"
    remote_root: str = "/remote/"
    merged: Sequence[str] = ("magnets", "history")
    # The legacy layout exposed each of these as a separate folder under the mount point.
    formerly_shown: Sequence[str] = ("magnets", "history", "links")

    def mounted_path(self, path: Column) -> Column:
        """Map a remote path to its mount path, or null if it is outside the merged folders."""
        relative_paths = (
            F.when(path.startswith(prefix), strip_prefix(path, prefix))
            for prefix in self.prefixes
        )
        return F.concat(F.lit(self.mount_point), F.coalesce(*relative_paths))

    def moved_path(self, path: Column) -> Column:
        """Map a legacy mount path to the current layout. Return null for other paths."""
        legacy_prefixes = [
            f"{self.mount_point}{folder}/" for folder in self.formerly_shown
        ]
        relative_paths = (
            F.when(path.startswith(prefix), strip_prefix(path, prefix))
            for prefix in legacy_prefixes
        )
        return F.concat(F.lit(self.mount_point), F.coalesce(*relative_paths))

    @property
    def prefixes(self) -> list[str]:
        return [f"{self.remote_root}{folder}/" for folder in self.merged]


DEFAULT_MOUNT = CloudMount()


def list_entries_under(listing: DataFrame, root: str) -> DataFrame:
    """Return the distinct entries under ``root`` with their ``relative_path``. ``root`` must end with a slash."""
    entries = listing.filter(F.col("file_path").startswith(root))
    relative_path = strip_prefix("file_path", root).alias("relative_path")
    return entries.select(relative_path, "kind", "size_bytes", "modified_at").distinct()


def list_mounted_files(
    listing: DataFrame, mount: CloudMount = DEFAULT_MOUNT
) -> DataFrame:
    """Return one row per mount path, taken from the first merged folder that contains it."""
    path = F.col("file_path")
    in_folder = {
        priority: path.startswith(prefix)
        for priority, prefix in enumerate(mount.prefixes)
    }
    return (
        listing.filter(any_of(in_folder.values()))
        .withColumn("place", first_match(in_folder))
        .groupBy(mount.mounted_path(path).alias("mount_path"))
        .agg(
            F.min("place").alias("place"),
            F.min_by("size_bytes", "place").alias("size_bytes"),
            F.min_by("modified_at", "place").alias("modified_at"),
            # Count distinct folders with a bitmask to avoid a second shuffle for deduplication.
            F.bit_count(
                F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("place")))
            ).alias("copies"),
        )
        .withColumn("upstream", F.get(F.lit(list(mount.merged)), F.col("place")))
        .select("mount_path", "upstream", "size_bytes", "modified_at", "copies")
    )


def storage_usage(listing: DataFrame, depth: int = 3) -> DataFrame:
    """Total files and bytes per folder down to ``depth``, aggregating at the deepest level before rolling up."""
    files = (
        listing.filter(F.col("kind") == "file")
        .select("file_path", "size_bytes")
        .distinct()
    )
    leaf_totals = files.groupBy(
        F.substring_index(parent_folder("file_path"), "/", depth + 1).alias("deepest")
    ).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    return (
        leaf_totals.withColumn("parts", F.split("deepest", "/"))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(depth))))
        .filter(F.col("depth") < F.size("parts"))
        .groupBy(
            F.array_join(F.slice("parts", 1, F.col("depth") + 1), "/").alias("folder"),
            "depth",
        )
        .agg(
            F.sum("files").alias("files"),
            F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total_bytes"),
        )
        .withColumn("readable_size", readable_size(F.col("total_bytes")))
    )
