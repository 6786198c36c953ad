"""Incremental refresh of the monthly user profiles for the viewer dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.jobs.daily_decisions import daily_decisions_table, refresh_decisions
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.profiles import (
    PROFILE_KEY,
    truncate_to_month,
    build_monthly_profiles,
)
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.session import small_broadcasts
from medialytics.sources.applied_facts import SUBJECT_KEY, FactChangeTracker
from medialytics.sources.bookmarks import Bookmark
from medialytics.sources.store import UpsertTable
from medialytics.workspace import materialize, materialize_with_metrics


def profiles_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of viewing profiles, with one row per user and month that has a completed play."""
    schema = """
        user_id string, month date, plays bigint, rewatches bigint, triggered bigint, new_titles bigint,
        active_days int, longest_streak int, peak_weekday int, peak_hour int, top_genre string"""
    return UpsertTable(spark, f"{out}/viewer_dashboard", schema, PROFILE_KEY)


@small_broadcasts
def refresh_profiles(
    catalog: DataFrame,
    viewers: DataFrame,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> None:
    """Refresh the decisions and recompute only the affected profiles.

    A month is affected if it has new or updated decisions, if a late-arriving play moves a title's first play out of
    it, or if it has a play of a title whose genres changed. Only the last case requires scanning all days.
    """
    spark = catalog.sparkSession
    refresh_decisions(catalog, viewers, out, policy)
    decisions = daily_decisions_table(spark, out)
    bookmark = Bookmark(spark, f"{out}/bookmarks/viewer_dashboard")
    first_plays_table = UpsertTable(
        spark,
        f"{out}/first_plays",
        "user_id string, item_id string, ts timestamp",
        USER_ITEM_KEY,
        bucket_by=["user_id"],
    )
    genre_tracker = FactChangeTracker(
        _get_genre_facts(catalog), f"{out}/applied_genres"
    )
    versions = decisions.read_all_versions()
    reclassified = [
        lookup_join(versions, titles, ["item_id"], "left_semi")
        for titles in genre_tracker.changed()
    ]
    changes, change_metrics = materialize_with_metrics(
        union_by_name([bookmark.unread(versions), *reclassified]).select(
            *USER_ITEM_KEY, "ts"
        ),
        slots=F.collect_set(first_plays_table.slot()),
    )
    if change_metrics["slots"]:
        genre_tracker.book(changes, ["item_id"])
        stored = first_plays_table.read(
            first_plays_table.in_slots(change_metrics["slots"]),
            among=changes.select("user_id").distinct(),
        )
        by_user_item = union_by_name(
            [changes, stored.withColumn("was", F.col("ts"))]
        ).groupBy(*USER_ITEM_KEY)
        first_plays = materialize(
            by_user_item.agg(F.min("ts").alias("ts"), F.min("was").alias("was"))
        )
        first_play_updates = first_plays.filter(~F.col("ts").eqNullSafe(F.col("was")))
        months = union_by_name(
            [
                changes.select("user_id", truncate_to_month("ts")),
                first_play_updates.select("user_id", truncate_to_month("was")).dropna(),
            ]
        )
        affected_keys, month_metrics = materialize_with_metrics(
            months.distinct(), days=F.collect_set(F.unix_date("month"))
        )

        candidates = decisions.around(month_metrics["days"], after=30).read(
            among=affected_keys.select("user_id").distinct()
        )
        candidates = candidates.select(
            *USER_ITEM_KEY, "ts", "watch_count", "download", truncate_to_month("ts")
        )
        plays = lookup_join(candidates, affected_keys, PROFILE_KEY, "left_semi")
        # Write profiles first: until the first plays are upserted, a retry finds the same affected months.
        profiles_table(spark, out).upsert(
            build_monthly_profiles(materialize(plays), first_plays, catalog)
        )
        first_plays_table.upsert(first_play_updates)
    genre_tracker.strike_outdated()
    bookmark.advance()


def _get_genre_facts(catalog: DataFrame) -> DataFrame:
    """Return each title's genres as a fact, ignoring order, duplicates and nulls, which do not affect profiles."""
    genres = F.array_sort(F.array_distinct(F.array_compact("genres")))
    fact = F.when(F.size(genres) > 0, F.to_json(genres))
    return catalog.select(F.lit("item_id"), "item_id", fact).toDF(*SUBJECT_KEY, "fact")
