"""Tables stored as plain Parquet, with writes that let a job be interrupted and safely rerun at any point.

Parquet has no MERGE, and overwriting a directory in place loses data if the job fails mid-write, so all
writers here only add files. Each table supports a single writer at a time.
"""

import logging
import secrets
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medialytics import workspace
from medialytics.functions.times import DAY, EPOCH, floor_time, utc_date
from medialytics.operators.joins import lookup_join
from medialytics.operators.ranking import first_per_key
from medialytics.session import session_settings
from medialytics.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

_FULL_LABEL = "full"
_CHANGES_LABEL = "changes"
_SUCCESS_MARKER = "_SUCCESS"
_MAX_REVISIONS = 64
_NUM_HASH_SLOTS = 4096
_SLOTS_PER_BUCKET = 256


@dataclass(frozen=True)
class RevisionLog:
    """A log of ``revision=N-LABEL`` directories under a root, each committed by writing a success marker.

    A revision labelled ``full`` is a snapshot that supersedes all earlier revisions.
    """

    spark: SparkSession
    root: str

    @contextmanager
    def new(self, label: str = _FULL_LABEL) -> Iterator[str]:
        """Yield a revision path that sorts after all earlier attempts, and commit it if the block succeeds."""
        folder = self._next(label)
        yield folder
        # Spark writes the same marker itself, but that can be disabled on the cluster.
        workspace.touch(self.spark, f"{folder}/{_SUCCESS_MARKER}")
        logger.info("wrote %s", folder)

    def current(self) -> list[str]:
        """Return the committed revision paths from the latest full snapshot onward, oldest first."""
        folders = []
        for name in filter(self._is_complete, reversed(self._names())):
            folders.insert(0, f"{self.root}/{name}")
            if name.endswith(f"-{_FULL_LABEL}"):
                break
        return folders

    def superseded(self) -> list[str]:
        """Return the revision paths that new reads no longer use, which the storage owner can expire."""
        current = self.current()
        folders = (f"{self.root}/{name}" for name in self._names())
        return [
            folder
            for folder in folders
            if current and folder < current[-1] and folder not in current
        ]

    def latest(self) -> str:
        """Return the path of the latest committed revision."""
        folders = self.current()
        if not folders:
            raise FileNotFoundError(f"nothing complete has been written to {self.root}")
        return folders[-1]

    def holds(self, label: str) -> bool:
        """Return whether a committed revision has the given label."""
        return any(
            name.endswith(f"-{label}") and self._is_complete(name)
            for name in self._names()
        )

    def announce(self) -> None:
        """Record a pending write. :meth:`settled` returns False until a later write commits."""
        workspace.touch(self.spark, f"{self._next('announced')}/_ANNOUNCED")

    def settled(self) -> bool:
        """Return whether the log is non-empty and the last started or announced write has committed."""
        return any(self._is_complete(name) for name in self._names()[-1:])

    def _next(self, label: str) -> str:
        return f"{self.root}/revision={max(map(_parse_revision_number, self._names()), default=0) + 1:09d}-{label}"

    def _names(self) -> list[str]:
        return [
            name
            for name in workspace.list_folder(self.spark, self.root)
            if name.startswith("revision=")
        ]

    def _is_complete(self, name: str) -> bool:
        return workspace.exists(self.spark, f"{self.root}/{name}/{_SUCCESS_MARKER}")


def _parse_revision_number(revision: str) -> int:
    return int(revision.rpartition("revision=")[2].partition("-")[0])


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that ignores partially committed files left by a killed application.

    By default every write stages under attempt 0, so the next write would commit those files along with its own.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Write a full result, such as a work list or report, as a new revision and read it back."""
    spark = rows.sparkSession
    with RevisionLog(spark, path).new() as folder:
        rows.write.format(file_format).options(**options).save(folder)
    return spark.read.format(file_format).schema(rows.schema).load(folder)


def read_published(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed result that :func:`publish` wrote to ``path``."""
    return spark.read.format(file_format).load(
        RevisionLog(spark, path).latest(), recursiveFileLookup=True
    )


@dataclass(frozen=True)
class _Table:
    """A table with a declared schema and key, optionally partitioned by date, by hash bucket, or both.

    ``day_of`` creates one partition per ``days_per_folder`` UTC days. ``bucket_by`` hashes the given columns to
    assign each row to one of 4,096 slots. Slots are grouped into 16 bucket partitions and sorted within each
    file, so reading a few slots prunes the other partitions and most row groups.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    day_of: str | None = None
    bucket_by: Sequence[str] = ()
    days_per_folder: int = 1
    day_spans: Sequence[tuple[float, float]] | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def around(
        self, days: Collection[int], before: float = 0, after: float = 0
    ) -> Self:
        """Return a view of the partitions near the given epoch days. Reads skip file listing for all others."""
        return replace(
            self,
            day_spans=[
                (day - before - self.days_per_folder + 1, day + after) for day in days
            ],
        )

    def touched_by(self, rows: DataFrame) -> Column:
        """Build a ``read`` filter for the date partitions of ``rows``, or their key range if ``day_of`` is unset."""
        if not self.day_of:
            leading_key = F.col(self.key[0])
            return (
                leading_key.between(
                    *rows.agg(F.min(leading_key), F.max(leading_key)).first()
                )
                | leading_key.isNull()
            )
        days = rows.select(self._day().alias("day")).distinct().collect()
        return F.col("day").isin([row.day for row in days])

    def slot(self) -> Column:
        """Return the hash slot computed from the ``bucket_by`` columns."""
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(_NUM_HASH_SLOTS)).cast("int")

    def in_slots(self, slots: Collection[int]) -> Column:
        """Build a ``read`` filter for ``slots``. Large sets would skip no row groups, so they only prune buckets."""
        bucket_filter = F.col("bucket").isin(
            sorted({slot // _SLOTS_PER_BUCKET for slot in slots})
        )
        return (
            bucket_filter & F.col("slot").isin(list(slots))
            if len(slots) < _SLOTS_PER_BUCKET
            else bucket_filter
        )

    def _day(self) -> Column:
        return utc_date(floor_time(self.day_of, self.days_per_folder * DAY))

    def _day_folders(self, folder: str) -> dict[int, str]:
        names = (
            name
            for name in workspace.list_folder(self.spark, folder)
            if name.startswith("day=")
        )
        return {
            (date.fromisoformat(name[4:]) - EPOCH.date()).days: f"{folder}/{name}"
            for name in names
        }

    def _scan(self, folders: list[str], schema: str, where: Column | None) -> DataFrame:
        schema += ", day date" * bool(self.day_of) + ", slot int, bucket int" * bool(
            self.bucket_by
        )
        if self.day_spans is not None:
            partitions = (
                item for folder in folders for item in self._day_folders(folder).items()
            )
            folders = [
                folder
                for day, folder in partitions
                if any(start <= day <= end for start, end in self.day_spans)
            ]
        if not folders:
            return create_empty_df(self.spark, schema)
        # By default Spark launches a separate listing task for each date partition.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                workspace.get_task_count(self.spark)
            )
        }
        with session_settings(self.spark, listing_conf):
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        return rows if where is None else rows.filter(where)

    def _write(self, rows: DataFrame, folder: str, distinct: bool = False) -> None:
        """Append files in the table's partition layout, optionally deduplicating after the repartition."""
        # On a cluster, AQE sizes the files. Locally, use every core to create the date partitions.
        num_tasks = (
            [workspace.get_task_count(self.spark)]
            if self.day_of and workspace.is_local(self.spark)
            else []
        )
        partition_cols = ["day"] * bool(self.day_of) + ["bucket"] * bool(self.bucket_by)
        if self.day_of:
            rows = rows.withColumn("day", self._day())
        if self.bucket_by:
            rows = rows.withColumn("slot", self.slot()).withColumn(
                "bucket", F.expr(f"slot div {_SLOTS_PER_BUCKET}")
            )
            rows = (
                rows.repartition(*num_tasks, *partition_cols)
                if num_tasks
                else rows.hint("rebalance", *partition_cols)
            )
        elif self.day_of:
            # Range partitioning gives each task a few whole days and splits a skewed day across tasks.
            # Ordering days by hash also spreads long runs of sparse days across tasks.
            rows = rows.withColumn("_order", F.xxhash64("day")).repartitionByRange(
                *num_tasks, "_order", *self.key
            )
        rows = (rows.distinct() if distinct else rows).drop("_order")
        output_df = (
            rows.sortWithinPartitions(*partition_cols, "slot", *self.key)
            if self.bucket_by
            else rows
        )
        create_append_writer(output_df).partitionBy(*partition_cols).parquet(folder)


class AppendTable(_Table):
    """An append-only table, stored as plain Parquet that any tool can read."""

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the stored rows, or return an empty DataFrame before the first write."""
        folders = [self.path] if workspace.exists(self.spark, self.path) else []
        return self._scan(folders, self.schema, where).select(*self.columns)

    def days(self) -> list[int]:
        """Return the first epoch day of each date partition."""
        return list(self._day_folders(self.path))

    def append(self, rows: DataFrame, distinct: bool = False) -> None:
        """Append rows without checking for existing keys. The caller must ensure they are new."""
        self._write(rows.select(*self.columns), self.path, distinct)
        logger.info("appended to %s", self.path)

    def append_new(self, rows: DataFrame) -> None:
        """Append the distinct rows whose key is not stored yet, so a rerun writes only what is missing."""
        if workspace.exists(self.spark, self.path):
            rows = lookup_join(
                rows,
                self.read(self.touched_by(rows)).select(*self.key),
                self.key,
                "left_anti",
            )
        self.append(rows, distinct=True)


class UpsertTable(_Table):
    """A merge-on-read table updated by key. Each write adds one revision containing only the changes."""

    @property
    def revisions(self) -> RevisionLog:
        return RevisionLog(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has committed."""
        return bool(self.revisions.current())

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, filtered by ``where`` and semi-joined with ``among``.

        Both filters apply before revisions are merged, so they must only use values that never change for a key.
        """
        folders = self.revisions.current()
        base, deltas = folders[:1], folders[1:]
        if among is not None or not deltas:
            rows = self._newest(folders, where, among)
        else:
            changed_keys = self._scan(deltas, self.schema, where).select(*self.key)
            unchanged_df = lookup_join(
                self._newest(base, where), changed_keys, self.key, "left_anti"
            )
            rows = unchanged_df.unionByName(self._newest(deltas, where))
        return rows.filter(F.col("_deleted").isNull()).select(*self.columns)

    def read_all_versions(self, where: Column | None = None) -> DataFrame:
        """Read rows including replaced and deleted versions. Unlike :meth:`read`, this is a plain scan."""
        return self._scan(self.revisions.current(), self.schema, where).select(
            *self.columns
        )

    def upsert(
        self,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        label: str = _CHANGES_LABEL,
    ) -> None:
        """Delete the stored rows in ``deletes``, then upsert ``rows`` by key, in one atomic commit."""
        rows = rows.select(*self.columns)
        if deletes is not None:
            tombstones = deletes.select(*self.columns, F.lit(True).alias("_deleted"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        with self.revisions.new(label) as folder:
            self._write(rows, folder)
        if len(self.revisions.current()) > _MAX_REVISIONS:
            self.compact()

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only the rows that differ from the stored ones, so a rerun writes no data."""
        self.upsert(self._changed(rows, self.read()))

    def replace(self, rows: DataFrame, within: DataFrame | None = None) -> None:
        """Overwrite the whole table with ``rows``, or only the part that matches a row of ``within``."""
        if within is None or not self.exists():
            self.upsert(rows, label=_FULL_LABEL)
        else:
            self._write_difference(rows, self.read(among=within.distinct()))

    def match(self, rows: DataFrame) -> None:
        """Sync the table to ``rows``, writing only the inserts, updates and deletes."""
        self._write_difference(rows, self.read())

    def _write_difference(self, rows: DataFrame, existing_df: DataFrame) -> None:
        self.upsert(
            self._changed(rows, existing_df),
            lookup_join(existing_df, rows.select(*self.key), self.key, "left_anti"),
        )

    def compact(self) -> None:
        """Compact all revisions into one snapshot, so that reads become a plain scan."""
        self.replace(self.read())

    def _newest(
        self, folders: list[str], where: Column | None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key in the given revisions, including ``_deleted`` tombstones."""
        rows = self._scan(
            folders, f"{self.schema}, _deleted boolean, revision string", where
        )
        if among is not None:
            rows = lookup_join(rows, among, among.columns, "left_semi")
        if len(folders) > 1:
            rows = first_per_key(
                rows, self.key, [F.desc("revision"), F.asc_nulls_first("_deleted")]
            )
        return rows.drop("revision")

    def _changed(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        return lookup_join(
            rows.select(*self.columns), existing_df, self.columns, "left_anti"
        )
