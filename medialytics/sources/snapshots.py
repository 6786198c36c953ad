"""Compressed, timestamped table snapshots that can be restored from storage alone."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from medialytics import workspace
from medialytics.functions.times import format_run_timestamp
from medialytics.sources.store import RevisionLog


@dataclass(frozen=True)
class SnapshotStore:
    """A folder of snapshots named ``yyyyMMdd_HHmmss``."""

    spark: SparkSession
    root: str

    def take(self, rows: DataFrame, taken_at: datetime) -> str:
        """Write a snapshot, verify it against ``rows`` and return its name.

        Each attempt writes to its own folder and is committed only after verification passes, so a failed
        attempt is never restored and retaking a snapshot does not affect earlier ones.
        """
        name = format_run_timestamp(taken_at)
        with self._attempts(name).new() as attempt_path:
            observation = Observation()
            rows.observe(observation, _fingerprint(rows)).write.parquet(
                f"{attempt_path}/rows", compression="zstd"
            )
            fingerprint = observation.get["fingerprint"]
            _verify_fingerprint(
                self.spark.read.schema(rows.schema).parquet(f"{attempt_path}/rows"),
                fingerprint,
                attempt_path,
            )
            workspace.touch(self.spark, f"{attempt_path}/fingerprint/{fingerprint}")
        return name

    def names(self) -> list[str]:
        """List the names of restorable snapshots, oldest first."""
        return [
            name
            for name in workspace.list_folder(self.spark, self.root)
            if self._attempts(name).current()
        ]

    def restore(self, name: str) -> DataFrame:
        """Read a snapshot's latest committed attempt and verify it against the source fingerprint."""
        attempt_path = self._attempts(name).latest()
        rows = self.spark.read.parquet(f"{attempt_path}/rows")
        (fingerprint,) = workspace.list_folder(
            self.spark, f"{attempt_path}/fingerprint"
        )
        _verify_fingerprint(rows, fingerprint, attempt_path)
        return rows

    def _attempts(self, name: str) -> RevisionLog:
        return RevisionLog(self.spark, f"{self.root}/{name}")


def _verify_fingerprint(copy: DataFrame, fingerprint: str, folder: str) -> None:
    if copy.agg(_fingerprint(copy)).first().fingerprint != fingerprint:
        raise RuntimeError(f"the snapshot in {folder} differs from its source")


def _fingerprint(rows: DataFrame) -> Column:
    """Build an aggregate checksum that covers every value and is independent of row order."""
    # xxhash64 skips nulls and empty arrays, so also hash each column's null flag and each array's size.
    array_sizes = [
        F.array_size(field.name)
        for field in rows.schema
        if isinstance(field.dataType, ArrayType)
    ]
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns), *array_sizes)
    aggregates = (F.count("*"), F.sum(row_hash.cast("decimal(28,0)")))
    return F.concat_ws(
        "_", *(aggregate.cast("string") for aggregate in aggregates)
    ).alias("fingerprint")
