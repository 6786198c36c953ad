"""Exactly-once processing of arbitrarily late rows with bounded streaming state.

With a watermark, Spark keeps ID and window state for the last few days of event time and drops older rows. To avoid
losing them, every batch also bypasses the state store and is written to a ``journal`` partitioned by day. Rows within
the retention period are resolved from state alone. Rows from expired days are resolved from the journal, reading only
the affected partitions.

The expiry cutoff is derived from the journal's latest day and never lags Spark's watermark. A retried batch may see
more days as expired and may duplicate some journal rows. Neither affects the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.functions.times import DAY, epoch_day, add_duration
from medialytics.operators.joins import lookup_join, union_by_name, unseen
from medialytics.sources.store import AppendTable, UpsertTable
from medialytics.streaming.runner import StreamSettings, format_duration, start
from medialytics.workspace import (
    list_folder,
    materialize,
    materialize_with_metrics,
    touch,
)


@dataclass(frozen=True)
class DeliveryStream:
    """The input stream of the job in ``out``, deduplicated by ID and event time. Both must be non-null."""

    rows: DataFrame
    id_column: str
    time: str
    out: str
    settings: StreamSettings

    def start_once(
        self, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each row to ``write_batch`` only in the batch where it first arrives. Retries get the same rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = batch_df.select("row.*", "passed_by")
            journal = self._journal(
                batch_df.select(
                    *self._identity, F.lit(batch_id).cast("bigint").alias("batch_id")
                )
            )
            is_late = self._has_expired(journal)(F.col(self.time))
            new_df, metrics = materialize_with_metrics(
                batch_df.filter(F.col("passed_by") == is_late).drop("passed_by"),
                late_days=F.collect_set(F.when(is_late, epoch_day(self.time))),
            )
            if metrics["late_days"]:
                history_df = journal.around(metrics["late_days"]).read(
                    F.col("batch_id") < batch_id
                )
                new_late_df = unseen(
                    new_df.filter(is_late), history_df, self._identity
                ).dropDuplicates(self._identity)
                new_df = materialize(new_df.filter(~is_late).unionByName(new_late_df))
            journal.append(
                new_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            write_batch(new_df, batch_id)

        deduped_df, bypass_df = (
            df.select(F.struct("*").alias("row")) for df in self._branches()
        )
        branches = [
            deduped_df.withColumn("passed_by", F.lit(False)),
            bypass_df.withColumn("passed_by", F.lit(True)),
        ]
        return start(union_by_name(branches), process_batch, self.out, self.settings)

    def start_windows(
        self,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        table: UpsertTable,
        duration: timedelta,
        slide: timedelta | None = None,
    ) -> StreamingQuery:
        """Maintain windowed aggregates in ``table``, counting each distinct row once per ``window`` it falls into.

        ``aggregate`` must group by ``keys`` and ``window`` and keep the ``window`` column. An expired window that
        receives a late row is recomputed from scratch, so batch retries are idempotent.
        """
        window = F.window(
            self.time, format_duration(duration), format_duration(slide or duration)
        )
        window_days = math.ceil(duration / DAY)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            journal = self._journal(batch_df.select("row.*"))
            has_expired = self._has_expired(journal)
            event_time = F.col("row")[self.time]
            late_days = F.collect_set(
                F.when(
                    has_expired(add_duration(event_time, -duration)),
                    epoch_day(event_time),
                )
            )
            batch_df, metrics = materialize_with_metrics(batch_df, late_days=late_days)
            incoming_df, updates_df = (
                batch_df.filter(F.isnotnull(col_name)).select(f"{col_name}.*")
                for col_name in ("row", "total")
            )
            journal.append(incoming_df)
            is_expired_window = has_expired(F.col("window.start"))
            changes = [updates_df.filter(~is_expired_window)]
            if metrics["late_days"]:
                late_windows = (
                    incoming_df.select(*keys, window)
                    .filter(is_expired_window)
                    .distinct()
                )
                history_df = (
                    journal.around(metrics["late_days"], window_days, window_days)
                    .read()
                    .withColumn("window", window)
                )
                affected_df = lookup_join(
                    history_df, late_windows, late_windows.columns, "left_semi"
                )
                changes.append(
                    aggregate(affected_df.dropDuplicates([*self._identity, "window"]))
                )
            table.upsert(union_by_name(changes))

        deduped_df, bypass_df = self._branches()
        aggregated_df = aggregate(deduped_df.withColumn("window", window))
        branches = [
            aggregated_df.select(F.struct("*").alias("total")),
            bypass_df.select(F.struct("*").alias("row")),
        ]
        return start(union_by_name(branches), process_batch, self.out, self.settings)

    @property
    def _identity(self) -> list[str]:
        return [self.id_column, self.time]

    @cached_property
    def _remembered_days(self) -> int:
        spark = self.rows.sparkSession
        retention_dir = f"{self.out}/remembered_days"
        touch(spark, f"{retention_dir}/{self.settings.remembered_days}")
        return min(map(int, list_folder(spark, retention_dir)))

    def _branches(self) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated stream and the full stream. They share a shuffle, so the input is parsed once."""
        repartitioned_df = self.rows.repartition(*self._identity)
        watermarked_df = repartitioned_df.withWatermark(
            self.time, format_duration(self._remembered_days * DAY)
        )
        return watermarked_df.dropDuplicates(self._identity), repartitioned_df

    def _journal(self, df: DataFrame) -> AppendTable:
        schema = df.schema.toNullable().toDDL()
        return AppendTable(
            df.sparkSession,
            f"{self.out}/journal",
            schema,
            self._identity,
            day_of=self.time,
        )

    def _has_expired(self, journal: AppendTable) -> Callable[[Column], Column]:
        """Return a predicate for timestamps whose state may have been evicted. Watermarks start at epoch day 0."""
        last_expired_day = max(
            0, max(journal.days(), default=0) - self._remembered_days
        )
        return lambda ts: epoch_day(ts) <= last_expired_day
