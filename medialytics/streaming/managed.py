"""Streaming download decisions against versioned dimensions, with new requests after failures and evictions.

Unlike :mod:`medialytics.streaming.downloads`, this job never revises a decision: each play is evaluated once, as of
the time it was received. Every batch reloads the published :class:`VersionedDimensions` and the download history, so
both can be updated while the job runs. Messages must be delivered in the order in which they were received.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.functions.times import DAY, EPOCH, to_micros
from medialytics.jobs.downloads import outbox, parse_relevant_messages, requests_table
from medialytics.operators import decisions
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.requests import select_first_request_per_attempt
from medialytics.operators.running import with_trailing_count_as_of_arrival
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import RevisionLog, UpsertTable
from medialytics.streaming.downloads import PLAY_PARTITIONING, start_decision_stream
from medialytics.streaming.runner import DEFAULT_SETTINGS, StreamSettings
from medialytics.workspace import materialize, materialize_with_metrics

_VALID_FROM_COLUMN = "since"


@dataclass(frozen=True)
class VersionedDimensions:
    """Versioned snapshots of the title and viewer dimensions used by the job in ``out``."""

    spark: SparkSession
    out: str

    def publish(
        self, titles: DataFrame, viewers: DataFrame, since: datetime = EPOCH
    ) -> None:
        """Publish a version of the titles and viewers, effective for messages received at or after ``since``.

        ``titles`` is the output of ``enrich_titles`` with library data. The first version also applies to all
        earlier times.
        """
        with self._revisions.new(
            f"{_VALID_FROM_COLUMN}{to_micros(since - EPOCH)}"
        ) as folder:
            titles.write.parquet(f"{folder}/titles")
            viewers.write.parquet(f"{folder}/viewers")

    def between(
        self, first: int, last: int
    ) -> Iterator[tuple[Column, DataFrame, DataFrame]]:
        """Yield a ``received_at`` filter, titles and viewers for each version in effect from ``first`` to ``last``.

        Both bounds are inclusive and in epoch microseconds.
        """
        folders = self._revisions.current() or [self._revisions.latest()]
        while first <= last:
            folder = folders.pop()
            valid_from = (
                int(folder.rpartition(_VALID_FROM_COLUMN)[2]) if folders else first
            )
            if valid_from <= last:
                tables = (
                    self.spark.read.parquet(f"{folder}/{name}")
                    for name in ("titles", "viewers")
                )
                yield F.unix_micros("received_at").between(valid_from, last), *tables
                last = valid_from - 1

    @property
    def _revisions(self) -> RevisionLog:
        return RevisionLog(self.spark, f"{self.out}/facts")


def managed_decisions_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table with one final decision per finished play, and the movie ID if that play triggered a request."""
    schema = """
        user_id string, item_id string, ts timestamp, event_id bigint, received_at timestamp, watch_count bigint,
        download boolean, reason string, requested_movie_id bigint"""
    return UpsertTable(
        spark, f"{out}/managed_decisions", schema, ["event_id"], **PLAY_PARTITIONING
    )


def start_managed_downloads(
    webhooks: DataFrame,
    out: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Stream updates to ``managed_decisions``, ``outbox``, ``bad_messages`` and ``batch_timings`` under ``out``.

    Publish :class:`VersionedDimensions` before the first batch, and report failures and evictions with
    ``record_requests``.
    """

    def process_plays(plays: DataFrame, days: list[int], slots: list[int]) -> None:
        spark = plays.sparkSession
        table = managed_decisions_table(spark, out)
        pruned_table = table.around(days, before=math.ceil(policy.rewatch_window / DAY))
        prior_plays = lookup_join(
            pruned_table.read_all_versions(table.in_slots(slots)),
            plays.select(*USER_ITEM_KEY),
            USER_ITEM_KEY,
            "left_semi",
        )
        prior_plays = materialize(prior_plays.select("event_id", "ts", *USER_ITEM_KEY))
        deduped_plays = plays.groupBy("event_id", "ts", *USER_ITEM_KEY).agg(
            F.min("received_at").alias("received_at")
        )
        received_micros = F.unix_micros("received_at")
        new_plays, received_range = materialize_with_metrics(
            deduped_plays.join(prior_plays, "event_id", "left_anti"),
            first=F.min(received_micros),
            last=F.max(received_micros),
        )
        if received_range["first"] is None:
            return
        window = policy.rewatch_window
        watch_counts_df = with_trailing_count_as_of_arrival(
            new_plays,
            prior_plays,
            USER_ITEM_KEY,
            "ts",
            "received_at",
            window,
            "watch_count",
        )
        enriched_df = union_by_name(
            decisions.enrich_plays(
                watch_counts_df.filter(is_effective), titles, viewers
            )
            for is_effective, titles, viewers in VersionedDimensions(
                spark, out
            ).between(**received_range)
        )
        decisions_df = decisions.apply_rules_with_overrides(enriched_df, policy)
        candidate_movie_id = F.when(
            decisions.is_download_approved() & decisions.is_requestable(),
            F.col("movie_id"),
        ).alias("movie_id")
        decisions_df, metrics = materialize_with_metrics(
            decisions_df.select(
                *watch_counts_df.columns, "download", "reason", candidate_movie_id
            ),
            wanted=F.count("movie_id"),
        )
        table.upsert(
            _issue_requests(decisions_df, out)
            if metrics["wanted"]
            else _rename_to_requested_movie_id(decisions_df)
        )

    messages = parse_relevant_messages(webhooks, policy, envelope=["received_at"])
    return start_decision_stream(
        messages,
        managed_decisions_table(webhooks.sparkSession, out),
        process_plays,
        out,
        settings,
    )


def _issue_requests(decisions_df: DataFrame, out: str) -> DataFrame:
    """Issue the requests that are due and set ``requested_movie_id`` on the plays that triggered them.

    Those plays are looked up in the outbox, so a retried batch marks the same ones.
    """
    request_outbox = outbox(decisions_df.sparkSession, out)
    request_history = requests_table(decisions_df.sparkSession, out)
    candidates_df = decisions_df.filter(F.isnotnull("movie_id"))
    request_outbox.issue(
        select_first_request_per_attempt(
            candidates_df, request_history.read(among=candidates_df.select("movie_id"))
        )
    )
    issued_df = lookup_join(
        request_outbox.issued().select("event_id", "movie_id"),
        candidates_df,
        ["event_id", "movie_id"],
        "left_semi",
    )
    return decisions_df.drop("movie_id").join(
        _rename_to_requested_movie_id(issued_df.distinct()), "event_id", "left"
    )


def _rename_to_requested_movie_id(plays: DataFrame) -> DataFrame:
    return plays.withColumnRenamed("movie_id", "requested_movie_id")
