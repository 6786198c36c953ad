"""Backup planning jobs. They write file lists for an external copy tool and do not copy or delete the files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.numbers import readable_size
from medialytics.functions.times import format_run_timestamp
from medialytics.operators import backups
from medialytics.operators.listings import list_entries_under
from medialytics.sources.store import RevisionLog, UpsertTable, publish

ENTRY_SCHEMA = (
    "relative_path string, kind string, size_bytes bigint, modified_at timestamp"
)


def mirror_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table that lists the photo mirror's contents."""
    return UpsertTable(spark, f"{out}/mirror_listing", ENTRY_SCHEMA, ["relative_path"])


def reconcile_mirror(
    scan_df: DataFrame, mirror: UpsertTable, out: str, force: bool = False
) -> None:
    """Sync the mirror listing to a scan of the mirror, so that missing files are copied again.

    The scan used by the previous run predates any copies recorded since, so it is skipped unless ``force`` is set.
    """
    scan_log = RevisionLog(mirror.spark, f"{out}/mirror_scans")
    entry_count, checksum = (
        scan_df.distinct()
        .agg(F.count("*"), F.bit_xor(F.xxhash64(*mirror.columns)))
        .first()
    )
    label = f"scan-{entry_count}-{checksum}"
    if force or not scan_log.settled() or not scan_log.latest().endswith(label):
        with scan_log.new(label):
            mirror.match(scan_df)


def update_mirror(source: DataFrame, mirror: UpsertTable, out: str) -> DataFrame:
    """Write ``mirror_plan`` and ``copy_list``, then upsert the planned copies into the mirror listing."""
    plan = publish(backups.mirror_plan(source, mirror.read()), f"{out}/mirror_plan")
    to_copy = plan.filter(F.col("status").isin("new", "changed"))
    mirror.upsert(
        publish(source.join(to_copy, "relative_path", "left_semi"), f"{out}/copy_list")
    )
    return plan


def back_up_configuration(
    listing: DataFrame,
    stack_root: str,
    run_at: datetime,
    out: str,
    roots: Sequence[str] = backups.CONFIGURATION_ROOTS,
    excludes: Sequence[str] = backups.CONFIGURATION_EXCLUDES,
) -> DataFrame:
    """Write the ``manifest`` and ``totals`` of a backup named after ``run_at``, and return the manifest."""
    name = f"backup_{format_run_timestamp(run_at)}"
    selected = backups.select_configuration(
        list_entries_under(listing, stack_root), roots, excludes
    )
    manifest = publish(
        selected.withColumn("backup_name", F.lit(name)),
        f"{out}/{name}/manifest",
        compression="zstd",
    )
    size = F.coalesce(F.sum("size_bytes"), F.lit(0))
    totals = manifest.agg(
        F.count("*").alias("files"),
        size.alias("bytes"),
        readable_size(size).alias("size"),
    )
    publish(totals, f"{out}/{name}/totals", "json")
    return manifest


def rotate_archives(
    listing: DataFrame, root: str, out: str, retention_count: int = 7
) -> DataFrame:
    """Rank the archives under ``root`` and write the expired ones to ``removal_list``."""
    ranked = backups.rank_archives(listing, root, retention_count)
    publish(ranked.filter("expired").drop("expired"), f"{out}/removal_list")
    return ranked
