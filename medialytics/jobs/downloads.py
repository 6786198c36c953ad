"""Apply the download policy: record decisions, request movies and free disk space."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.times import add_duration
from medialytics.jobs.playback import quarantine_messages
from medialytics.operators import decisions, movies, playback, requests, storage
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.ranking import first_per_key
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.logs import DECISION_LOG
from medialytics.sources.outbox import Outbox
from medialytics.sources.store import RevisionLog, UpsertTable, publish
from medialytics.sources.tables import SCHEMAS, create_empty_df
from medialytics.sources.webhooks import parse_webhooks
from medialytics.workspace import materialize

DECISION_COLUMNS = (
    "event_id",
    "ts",
    "user_id",
    "item_id",
    "watch_count",
    "download",
    "reason",
    "message",
)

# Generated request IDs start here to avoid collisions with IDs assigned by the movie manager.
_FIRST_GENERATED_ID = 2**62


def parse_relevant_messages(
    webhooks: DataFrame,
    policy: DownloadPolicy = DEFAULT_POLICY,
    envelope: Sequence[str] = (),
) -> DataFrame:
    """Parse webhooks and return completed plays and invalid messages. Only invalid messages retain their payload."""
    is_invalid = F.col("error").isNotNull()
    relevant = parse_webhooks(webhooks, details=(), envelope=envelope).filter(
        is_invalid | playback.is_completed(policy)
    )
    return relevant.withColumn("payload", F.when(is_invalid, F.col("payload")))


def decide_downloads(
    webhooks: DataFrame,
    catalog: DataFrame,
    viewers: DataFrame,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute one download decision per completed play from raw webhooks.

    Overwrites ``decisions`` and ``decision_log`` under ``out``, and appends to ``bad_messages``.
    """
    messages = materialize(parse_relevant_messages(webhooks, policy))
    quarantine_messages(messages, out)
    return decide_events(
        messages.filter(F.col("error").isNull()), catalog, viewers, out, policy
    )


def decide_events(
    events: DataFrame,
    catalog: DataFrame,
    viewers: DataFrame,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute one decision per completed play from valid events. Overwrites ``decisions`` and ``decision_log``."""
    plays = playback.rolling_watch_count(
        playback.get_completed_plays(events, policy), policy
    )
    titles = decisions.enrich_titles(catalog, policy=policy)
    decisions_df = decisions.apply_download_rules(
        decisions.enrich_plays(plays, titles, viewers), policy
    )
    published = publish(
        decisions_df.select(*DECISION_COLUMNS, "title", "tracked"), f"{out}/decisions"
    )
    lines = decisions.format_decision_logs(
        published.sortWithinPartitions("ts", "event_id")
    )
    with RevisionLog(events.sparkSession, f"{out}/decision_log").new() as folder:
        lines.write.text(f"{folder}/{DECISION_LOG}")
    return published


def outbox(spark: SparkSession, out: str) -> Outbox:
    """Return the outbox of issued search commands."""
    return Outbox(spark, f"{out}/outbox")


def issue_commands(
    decisions_df: DataFrame,
    catalog: DataFrame,
    library: DataFrame,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Request each approved movie once, publish ``unmanaged_titles``, and return all requests in the outbox."""
    commands = outbox(decisions_df.sparkSession, out)
    approved = materialize(decisions.get_approved_titles(decisions_df))
    managed = materialize(movies.match_titles_to_movies(catalog, library, policy))
    commands.issue(decisions.get_pending_downloads(approved.join(managed, "item_id")))
    publish(
        decisions.unmanaged_titles(approved, managed, catalog),
        f"{out}/unmanaged_titles",
    )
    return commands.requests().drop("user_id", "cause", "attempt")


def requests_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the download history table, which holds both ingested and generated requests."""
    return UpsertTable(
        spark, f"{out}/download_history", SCHEMAS["download_history"], ["request_id"]
    )


def record_requests(updates: DataFrame, out: str) -> None:
    """Upsert requests and their status updates into the download history. A stale update never reverts an outcome."""
    table = requests_table(updates.sparkSession, out)
    versions = union_by_name(
        [
            updates.withColumn("reported", F.lit(True)),
            table.read(among=updates.select("request_id")),
        ]
    )
    precedence = [F.isnull("removed_at"), F.isnull("ended_at"), F.desc("reported")]
    table.upsert_changed(first_per_key(versions, table.key, precedence))


def manage_requests(approved: DataFrame, out: str) -> DataFrame:
    """Request the approved movies that the download history allows, and return the latest request for each movie.

    Commands are written to the outbox first. Any requests missing from the history are then backfilled from the
    outbox, so the next run completes an interrupted one.
    """
    spark = approved.sparkSession
    table = requests_table(spark, out)
    commands = outbox(spark, out)
    commands.issue(requests.build_next_requests(approved, table.read()))
    generated_id = _FIRST_GENERATED_ID + F.shiftrightunsigned(
        F.xxhash64("movie_id", "attempt"), 2
    )
    latest = table.read().groupBy("movie_id").agg(F.max("requested_at").alias("latest"))
    missing = (
        commands.requests()
        .withColumn("request_id", generated_id)
        .join(table.read(), "request_id", "left_anti")
    )
    # A new request must be the latest for its movie, even if earlier requests have out-of-order timestamps.
    requested_at = F.greatest(
        "requested_at", add_duration("latest", timedelta(microseconds=1))
    )
    queued = lookup_join(missing, latest, ["movie_id"]).withColumns(
        {"requested_at": requested_at, "state": F.lit("queued")}
    )
    table.upsert(union_by_name([queued, create_empty_df(spark, table.schema)]))
    return first_per_key(
        commands.requests().drop("command_name"), ["movie_id"], [F.desc("attempt")]
    )


def library_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the stored copy of the movie library, where evictions are recorded."""
    schema = f"{SCHEMAS['library_movies']}, evicted_at timestamp"
    return UpsertTable(spark, f"{out}/library_movies", schema, ["movie_id"])


def refresh_library(library: DataFrame, out: str) -> None:
    """Sync the stored copy with ``library``. An evicted movie stays evicted until it is reimported."""
    table = library_table(library.sparkSession, out)
    is_evicted = F.col("evicted_at").isNotNull()
    evictions = (
        table.read().filter(is_evicted).select("movie_id", "imported_at", "evicted_at")
    )
    merged = lookup_join(library, evictions, ["movie_id", "imported_at"])
    table.match(merged.withColumn("has_file", F.col("has_file") & ~is_evicted))


def evict_idle_movies(
    catalog: DataFrame,
    completed_plays: DataFrame,
    as_of: datetime,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write ``evictions`` and ``freed_space`` for the stored library, and mark the evicted movies as having no file.

    No files are deleted.
    """
    table = library_table(catalog.sparkSession, out)
    library = table.read()
    evictions = publish(
        movies.find_eviction_candidates(
            library, catalog, completed_plays, as_of, policy
        ),
        f"{out}/evictions",
    )
    freed_space = evictions.agg(
        F.count("*").alias("movies"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes"),
    )
    publish(freed_space, f"{out}/freed_space", "json")
    _book_evictions(table, evictions, as_of)
    return evictions


def relieve_disk_pressure(
    catalog: DataFrame,
    completed_plays: DataFrame,
    budget_bytes: int,
    as_of: datetime,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write ``disk_plan``, ``evictions`` and ``disk_report`` for the stored library, and record the evictions in it.

    No files are deleted.
    """
    table = library_table(catalog.sparkSession, out)
    is_evicted = F.col("action") == "evict"
    plan = publish(
        storage.build_eviction_plan(
            table.read(), catalog, completed_plays, budget_bytes, policy
        ),
        f"{out}/disk_plan",
    )
    evictions = plan.filter(is_evicted).join(
        table.read().select("movie_id", "folder"), "movie_id"
    )
    publish(
        evictions.select("movie_id", "folder", "place", "size_bytes"),
        f"{out}/evictions",
    )
    used, freed = (
        F.coalesce(F.sum(F.when(cond, F.col("size_bytes"))), F.lit(0))
        for cond in (F.lit(True), is_evicted)
    )
    report = {
        "budget_bytes": F.lit(budget_bytes).cast("bigint"),
        "used_bytes": used,
        "freed_bytes": freed,
        "bytes_over_budget": F.greatest(used - freed - budget_bytes, F.lit(0)),
    }
    publish(
        plan.agg(*(value.alias(name) for name, value in report.items())),
        f"{out}/disk_report",
        "json",
    )
    _book_evictions(table, plan.filter(is_evicted), as_of)
    return plan


def _book_evictions(table: UpsertTable, evictions: DataFrame, as_of: datetime) -> None:
    evicted = table.read().join(evictions, "movie_id", "left_semi")
    table.upsert(
        evicted.withColumns({"has_file": F.lit(False), "evicted_at": F.lit(as_of)})
    )
