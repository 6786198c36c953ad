"""Build the daily monitoring dashboard from the tables that the ingestion and decision jobs write to one folder.

Metrics are stored per day and source table. A refresh recomputes only the days with inserted or updated rows in each
source, then assembles the dashboard from the stored metrics.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of, holds
from medialytics.functions.numbers import percent
from medialytics.functions.times import DAY, EPOCH, epoch_day, utc_date
from medialytics.jobs.conversion import attempts_table
from medialytics.jobs.daily_decisions import daily_decisions_table, refresh_decisions
from medialytics.jobs.logs import dated_lines_table
from medialytics.jobs.playback import bad_messages_table, events_table, history_table
from medialytics.operators import decisions
from medialytics.operators.history import filter_completed_history
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.logs import LATENCY_TARGET_MS, daily_decision_rates
from medialytics.operators.ranking import first_per_key
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.bookmarks import Bookmark
from medialytics.sources.logs import DECISION_LOG, read_log_files, write_log_days
from medialytics.sources.store import AppendTable, UpsertTable, publish
from medialytics.workspace import materialize, materialize_with_metrics

COUNT_COLUMNS = (
    "events",
    "bad_messages",
    "triggered",
    "rejected",
    "active_users",
    "slow_events",
    "failed_conversions",
)

_METRICS_SCHEMA = f"source string, day date, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, top_item_id string"
_DAY_PARTITION_PATTERN = re.compile(r"/day=(\d{4}-\d\d-\d\d)/[^/]+$")


def refresh_dashboard(
    catalog: DataFrame,
    viewers: DataFrame,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the decisions and overwrite ``dashboard`` with one row per UTC day with any activity.

    A late-arriving play updates its own day and any later days whose decisions it changes. Decisions are counted from
    the decision log, as an operator would count them, and nothing is published if the log does not reconcile with the
    decisions table. ``rebuild`` rewrites the log and recomputes the metrics for all days.
    """
    spark = catalog.sparkSession
    refresh_decisions(catalog, viewers, out, policy)
    metrics = _MetricsStore(
        UpsertTable(spark, f"{out}/daily_figures", _METRICS_SCHEMA, ["source", "day"]),
        out,
        rebuild,
    )
    first_seen = UpsertTable(
        spark,
        f"{out}/first_days",
        "item_id string, watched date, kept date",
        ["item_id"],
    )

    decisions_df = materialize(
        metrics.reopen("decisions", daily_decisions_table(spark, out), "ts")
    )
    plays = filter_completed_history(
        metrics.reopen("history", history_table(spark, out), "played_at"), policy
    )
    lines = metrics.reopen("logs", dated_lines_table(spark, out), "logged_at")
    bad_messages = metrics.reopen("quarantine", bad_messages_table(spark, out), "ts")
    attempts = metrics.reopen_moving(
        "tracker", attempts_table(spark, out), "attempted_at"
    )
    daily_counts = {
        "events": _aggregate_by_day(
            metrics.reopen("events", events_table(spark, out), "ts"),
            "ts",
            events=F.count("*"),
        ),
        "quarantine": _aggregate_by_day(bad_messages, "ts", bad_messages=F.count("*")),
        "history": _aggregate_by_day(
            plays, "played_at", active_users=F.count_distinct("user_id")
        ),
        "logs": _aggregate_by_day(
            lines.filter(F.col("latency_ms") >= LATENCY_TARGET_MS),
            "logged_at",
            slow_events=F.count("*"),
        ),
        "tracker": _aggregate_by_day(
            attempts.filter(~F.col("success")),
            "attempted_at",
            failed_conversions=F.count("*"),
        ),
    }
    if not decisions_df.isEmpty():
        daily_counts["decisions"] = _log_and_count_decisions(decisions_df, out).join(
            _most_rewatched(decisions_df), "day", "left"
        )
        _update_first_seen_dates(
            first_seen, decisions_df, daily_decisions_table(spark, out)
        )
    facts = union_by_name(
        [metrics.store(daily_counts), _get_new_title_bytes(first_seen.read(), catalog)]
    ).dropna(subset="day")

    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*COUNT_COLUMNS, "watched_bytes", "kept_bytes")
    ]
    # The unpartitioned window is safe because there is only one row per day.
    total_watched, total_kept = (
        F.sum(name).over(Window.orderBy("day"))
        for name in ("watched_bytes", "kept_bytes")
    )
    dashboard = (
        facts.groupBy("day")
        .agg(*totals, F.max("top_item_id").alias("top_item_id"))
        .withColumn("saved_pct", percent(total_watched - total_kept, total_watched))
        .filter(any_of(F.col(name) > 0 for name in COUNT_COLUMNS))
    )
    return publish(
        dashboard.select("day", *COUNT_COLUMNS, "top_item_id", "saved_pct"),
        f"{out}/dashboard",
    )


class _MetricsStore:
    """Tracks the days invalidated in each source during one refresh and stores their recomputed metrics."""

    def __init__(self, table: UpsertTable, out: str, rebuild: bool):
        self._table, self._reopened = table, []
        self._bookmark = Bookmark(
            table.spark, f"{out}/bookmarks/dashboard", rewind=rebuild
        )

    def reopen(
        self, source: str, table: AppendTable | UpsertTable, time_col: str
    ) -> DataFrame:
        """Invalidate the days with changes in ``table`` and return all their rows. ``time_col`` must be immutable."""
        if (
            table.day_of == time_col
            and table.days_per_folder == 1
            and not table.bucket_by
        ):
            return self._reopen_folders(source, table)
        scan = (
            table.read_all_versions()
            if isinstance(table, UpsertTable)
            else table.read()
        )
        days = (
            self._bookmark.unread(scan)
            .agg(F.collect_set(epoch_day(time_col)))
            .first()[0]
        )
        if not days:
            return scan.limit(0)
        self._reopened.append(
            (F.col("source") == source) & F.unix_date("day").isin(days)
        )
        return table.read(_day_filter(time_col, days))

    def _reopen_folders(
        self, source: str, table: AppendTable | UpsertTable
    ) -> DataFrame:
        """Infer the changed days from the daily partition paths of new files, so their rows are read only once."""
        df = table.read()
        dates = {
            day
            for uri in self._bookmark.unread_files(df)
            for day in _DAY_PARTITION_PATTERN.findall(uri)
        }
        days = [(date.fromisoformat(day) - EPOCH.date()).days for day in sorted(dates)]
        if not days:
            return df.limit(0)
        self._reopened.append(
            (F.col("source") == source) & F.unix_date("day").isin(days)
        )
        return (
            df.dropna(subset=table.day_of)
            if self._bookmark.all_unread(df)
            else table.around(days).read()
        )

    def reopen_moving(
        self, source: str, table: UpsertTable, time_col: str
    ) -> DataFrame:
        """Like :meth:`reopen`, but for a mutable ``time_col``: an updated row's previous day is also invalidated.

        A table rewrite discards the previous row versions, so in that case all days are invalidated.
        """
        scan = table.read_all_versions()
        changed_keys = self._bookmark.unread(scan).select(*table.key)
        if self._bookmark.all_unread(scan):
            self._reopened.append(F.col("source") == source)
            return table.read()
        if changed_keys.isEmpty():
            return scan.limit(0)
        versions = lookup_join(
            table.read_all_versions(table.touched_by(changed_keys)),
            changed_keys,
            table.key,
            "left_semi",
        )
        days = versions.agg(F.collect_set(epoch_day(time_col))).first()[0]
        if not days:
            return scan.limit(0)
        self._reopened.append(
            (F.col("source") == source) & F.unix_date("day").isin(days)
        )
        day_filter = _day_filter(time_col, days)
        keys = materialize(table.read_all_versions(day_filter).select(*table.key))
        return table.read(table.touched_by(keys), among=keys).filter(day_filter)

    def store(self, daily_counts: dict[str, DataFrame]) -> DataFrame:
        """Replace the invalidated metrics with each source's ``daily_counts`` and return all metrics."""
        unchanged = [self._table.read().filter(~holds(any_of(self._reopened)))]
        self._table.replace(
            union_by_name(
                unchanged
                + [
                    df.withColumn("source", F.lit(name))
                    for name, df in daily_counts.items()
                ]
            )
        )
        self._bookmark.advance()
        return self._table.read()


def _day_filter(time_col: str, days: list[int]) -> Column:
    """Build a filter for the given epoch days, with a range predicate that enables row group skipping."""
    return F.col(time_col).between(
        EPOCH + min(days) * DAY, EPOCH + (max(days) + 1) * DAY
    ) & epoch_day(time_col).isin(days)


def _aggregate_by_day(df: DataFrame, time_col: str, **measures: Column) -> DataFrame:
    return df.groupBy(utc_date(time_col).alias("day")).agg(
        *(value.alias(name) for name, value in measures.items())
    )


def _log_and_count_decisions(decisions_df: DataFrame, out: str) -> DataFrame:
    """Write the decision log for complete days, read it back, and return daily counts validated against the input."""
    spark = decisions_df.sparkSession
    folder = write_log_days(
        decisions.format_decision_logs(decisions_df),
        f"{out}/decision_log",
        DECISION_LOG,
    )
    expected = _aggregate_by_day(
        decisions_df, "ts", downloads=F.count_if("download"), decisions=F.count("*")
    )
    comparison = (
        daily_decision_rates(read_log_files(spark, folder))
        .join(expected, "day", "full")
        .fillna(0)
    )
    is_mismatch = F.expr("triggered != downloads OR triggered + rejected != decisions")
    daily_counts, metrics = materialize_with_metrics(
        comparison, odd=F.count_if(is_mismatch)
    )
    if metrics["odd"]:
        raise RuntimeError(
            f"the decision log in {out} disagrees with the decisions on {metrics['odd']} days"
        )
    return daily_counts


def _most_rewatched(decisions_df: DataFrame) -> DataFrame:
    group_cols = (utc_date("ts").alias("day"), F.col("item_id").alias("top_item_id"))
    rewatches = (
        decisions_df.filter(F.col("watch_count") >= 2).groupBy(*group_cols).count()
    )
    return first_per_key(rewatches, ["day"], [F.desc("count"), "top_item_id"])


def _update_first_seen_dates(
    first_seen: UpsertTable, decisions_df: DataFrame, all_decisions: UpsertTable
) -> None:
    """Upsert each title's first ``watched`` and first ``kept`` dates from the decisions of the refreshed days.

    These dates only move earlier, unless updated data revokes a title's first download approval. In that case the
    title's full decision history is read.
    """

    def get_title_dates(plays: DataFrame) -> DataFrame:
        per_day = plays.groupBy("item_id", utc_date("ts").alias("watched")).agg(
            F.bool_or("download").alias("chosen")
        )
        return per_day.select(
            "item_id",
            "watched",
            F.when(F.col("chosen"), F.col("watched")).alias("kept"),
        )

    updates = materialize(get_title_dates(decisions_df))
    existing = first_seen.read(among=updates.select("item_id").distinct())
    rejected = updates.filter(F.isnull("kept")).select(
        "item_id", F.col("watched").alias("kept")
    )
    revoked = materialize(
        existing.join(rejected, ["item_id", "kept"], "left_semi").select("item_id")
    )
    parts = [updates, existing.join(revoked, "item_id", "left_anti")]
    if not revoked.isEmpty():
        parts.append(get_title_dates(all_decisions.read(among=revoked)))
    first_seen.upsert(
        union_by_name(parts)
        .groupBy("item_id")
        .agg(*(F.min(name).alias(name) for name in ("watched", "kept")))
    )


def _get_new_title_bytes(first_seen: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each title's size twice: on the ``day`` it was first watched and on the day it was first approved."""
    sizes = first_seen.join(catalog.select("item_id", "size_bytes"), "item_id")
    return union_by_name(
        sizes.select(name, "size_bytes").toDF("day", f"{name}_bytes")
        for name in ("watched", "kept")
    )
