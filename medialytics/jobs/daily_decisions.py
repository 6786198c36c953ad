"""Incrementally maintain the download decision for every stored play, with the same result as a full recompute.

A new play only affects watch counts for the same user and title within the following rewatch window. A changed title
or viewer only affects its own plays, and only if the rules now evaluate differently for it.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.times import DAY, epoch_day, to_micros
from medialytics.jobs.playback import events_table
from medialytics.operators import decisions
from medialytics.operators.joins import union_by_name
from medialytics.operators.playback import (
    USER_ITEM_KEY,
    get_completed_plays,
    update_watch_counts,
)
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.session import small_broadcasts
from medialytics.sources.applied_facts import SUBJECT_KEY, FactChangeTracker
from medialytics.sources.bookmarks import Bookmark
from medialytics.sources.store import UpsertTable


def daily_decisions_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table with the current decision for each completed play, partitioned by UTC day."""
    schema = """
        event_id bigint, ts timestamp, user_id string, item_id string, watch_count bigint, download boolean,
        reason string, message string, title string"""
    return UpsertTable(
        spark, f"{out}/daily_decisions", schema, ["event_id"], day_of="ts"
    )


@small_broadcasts
def refresh_decisions(
    catalog: DataFrame,
    viewers: DataFrame,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> None:
    """Compute decisions for events stored in ``out`` since the last run, and update any affected decisions.

    Only the day partitions around the new plays are read. If the rules now evaluate differently for a title or viewer
    with earlier plays, all partitions are scanned, but their watch counts are not recomputed.
    """
    spark = catalog.sparkSession
    _enforce_counting_rules(spark, out, policy)
    table = daily_decisions_table(spark, out)
    bookmark = Bookmark(spark, f"{out}/bookmarks/daily_decisions")
    plays, metrics = workspace.materialize_with_metrics(
        get_completed_plays(bookmark.unread(events_table(spark, out).read()), policy),
        days=F.collect_set(epoch_day("ts")),
    )
    titles = decisions.enrich_titles(catalog, policy=policy)
    change_tracker = FactChangeTracker(
        _facts(titles, viewers, policy), f"{out}/applied_facts"
    )
    if metrics["days"] or change_tracker.changed():
        change_tracker.book(plays, USER_ITEM_KEY)
        window_days = math.ceil(policy.rewatch_window / DAY)
        affected = [
            update_watch_counts(
                plays,
                table.around(
                    metrics["days"], window_days, window_days
                ).read_all_versions(),
                policy,
            )
        ]
        affected += [
            table.read(among=changed_keys) for changed_keys in change_tracker.changed()
        ]
        watch_counts = (
            union_by_name(affected)
            .groupBy("event_id", "ts", *USER_ITEM_KEY)
            .agg(F.max("watch_count").alias("watch_count"))
        )
        decisions_df = decisions.apply_download_rules(
            decisions.enrich_plays(watch_counts, titles, viewers), policy
        )
        table.upsert(workspace.materialize(decisions_df.select(*table.columns)))
    change_tracker.strike_outdated()
    bookmark.advance()


def _facts(titles: DataFrame, viewers: DataFrame, policy: DownloadPolicy) -> DataFrame:
    """Evaluate the rules for each title and viewer. Unknown ones have no row, which is equivalent to a null fact."""
    threshold = F.when(F.col("tracked"), F.lit(str(policy.watch_threshold)))
    dimensions = [
        (titles, "item_id", decisions.instant_download_reason(policy)),
        (viewers, "user_id", threshold),
    ]
    return union_by_name(
        df.select(F.lit(key), key, fact).toDF(*SUBJECT_KEY, "fact")
        for df, key, fact in dimensions
    )


def _enforce_counting_rules(
    spark: SparkSession, out: str, policy: DownloadPolicy
) -> None:
    rules_marker = f"{policy.completion_pct}pct-{to_micros(policy.rewatch_window)}us"
    if set(workspace.list_folder(spark, f"{out}/counting_rules")) - {rules_marker}:
        raise ValueError(
            f"the plays in {out} were counted with another completion mark or window; use a new folder"
        )
    workspace.touch(spark, f"{out}/counting_rules/{rules_marker}")
