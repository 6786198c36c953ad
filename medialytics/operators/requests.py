"""Download request history: when to re-request a movie, and how effective each download rule was."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds
from medialytics.operators.decisions import is_requestable
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.movies import TITLE_JOIN_KEY, with_title_join_key
from medialytics.operators.ranking import first_per_key
from medialytics.operators.running import with_running_aggregates
from medialytics.workspace import materialize

_MAX_LONG = 2**63 - 1


def build_next_requests(decisions: DataFrame, history: DataFrame) -> DataFrame:
    """Build the next request for each movie from approved decisions enriched with movie attributes.

    A previously requested movie is only requested again if it is played after its last request failed
    (``retry``) or after that request's file was removed (``evicted``).
    """
    last_request = F.max(
        F.struct("requested_at", "request_id", "state", "ended_at", "removed_at")
    ).alias("last")
    request_summary = history.groupBy("movie_id").agg(
        last_request, F.count("*").alias("requests")
    )
    last_state = F.col("last.state")
    played_at = F.col("ts")
    cause = first_match(
        {
            "first": F.col("requests").isNull(),
            "retry": (last_state == "failed") & (played_at > F.col("last.ended_at")),
            "evicted": (last_state == "completed")
            & (played_at > F.col("last.removed_at")),
        }
    )
    candidates = lookup_join(
        decisions.filter(is_requestable()), request_summary, ["movie_id"]
    ).withColumn("cause", cause)
    earliest = first_per_key(
        candidates.filter(F.col("cause").isNotNull()), ["movie_id"], ["ts", "event_id"]
    )
    attempt = (F.coalesce("requests", F.lit(0)) + 1).alias("attempt")
    return earliest.select(
        "movie_id",
        "event_id",
        played_at.alias("requested_at"),
        "user_id",
        "reason",
        "cause",
        attempt,
    )


def select_first_request_per_attempt(
    candidates: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the earliest received candidate play for each ``movie_id`` and ``attempt`` as a request.

    A movie reopens for requests right after its download fails or its file is removed. Reopen events and plays are
    unioned into one timeline, where a running count of reopen events assigns each play its ``attempt``.
    """
    is_failed = F.col("state") == "failed"
    removed_at = F.when(F.col("state") == "completed", F.col("removed_at"))
    reopen_events = (
        history.groupBy(
            "movie_id",
            F.when(is_failed, F.col("ended_at"))
            .otherwise(removed_at)
            .alias("received_at"),
        )
        .agg(F.max(F.when(is_failed, "retry").otherwise("evicted")).alias("cause"))
        .filter(F.isnotnull("received_at"))
        .select(
            "movie_id",
            "received_at",
            F.struct("received_at", "cause").alias("last"),
            F.lit(1).alias("reopened"),
        )
    )
    timeline = union_by_name(
        [
            candidates.select(
                "movie_id", "received_at", "event_id", "user_id", "reason"
            ),
            reopen_events,
        ]
    )
    order_by = ["received_at", F.asc_nulls_last("event_id")]
    plays = with_running_aggregates(
        timeline, ["movie_id"], order_by, {"reopened": F.sum, "last": F.max}
    ).filter(F.isnotnull("event_id"))
    plays_with_attempt = plays.withColumns(
        {
            "cause": F.coalesce("last.cause", F.lit("first")),
            "attempt": F.coalesce("reopened", F.lit(0)) + 1,
        }
    )
    first_plays = first_per_key(
        plays_with_attempt.drop("last", "reopened"), ["movie_id", "attempt"], order_by
    )
    return first_plays.withColumnRenamed("received_at", "requested_at")


def evaluate_download_rules(
    history: DataFrame,
    library: DataFrame,
    catalog: DataFrame,
    completed_plays: DataFrame,
) -> DataFrame:
    """Report, for each download rule, the plays served from local disk and the downloaded bytes never played.

    A range join of plays to downloads would be expensive, since a popular movie has many of both. Instead, they
    are unioned into one timeline per movie and rule. A forward pass gives each play the latest removal time of
    the files imported before it; a backward pass gives each download the time of the next play.
    """
    requests = history.fillna({"reason": "unknown"})
    is_download = holds((F.col("state") == "completed") & F.col("ended_at").isNotNull())
    downloads = materialize(
        lookup_join(
            requests.filter(is_download),
            with_title_join_key(library).select("movie_id", *TITLE_JOIN_KEY),
            ["movie_id"],
            "inner",
        ).select(
            *TITLE_JOIN_KEY,
            "reason",
            "request_id",
            "size_bytes",
            F.unix_micros("ended_at").alias("at"),
            F.coalesce(F.unix_micros("removed_at"), F.lit(_MAX_LONG)).alias("until"),
        )
    )
    plays = lookup_join(
        completed_plays,
        with_title_join_key(catalog).select("item_id", *TITLE_JOIN_KEY),
        ["item_id"],
        "inner",
    )
    plays = plays.select(
        *TITLE_JOIN_KEY, "user_id", F.unix_micros("played_at").alias("at")
    )
    is_play = F.col("request_id").isNull()
    partition_keys = [*TITLE_JOIN_KEY, "reason"]
    timeline = union_by_name(
        [
            downloads,
            lookup_join(
                plays,
                downloads.select(*partition_keys).distinct(),
                TITLE_JOIN_KEY,
                "inner",
            ),
        ]
    ).withColumns(
        {"kept_until": F.col("until"), "next_play": F.when(is_play, F.col("at"))}
    )
    # A play with the same timestamp as an import is ordered before the import.
    timeline = with_running_aggregates(
        timeline,
        partition_keys,
        ["at", F.asc_nulls_first("request_id")],
        {"kept_until": F.max},
    )
    timeline = with_running_aggregates(
        timeline,
        partition_keys,
        [F.desc("at"), F.desc_nulls_last("request_id")],
        {"next_play": F.min},
    )
    is_used = F.col("next_play") < F.col("until")
    usage = timeline.groupBy("reason").agg(
        F.count_if(is_play & (F.col("at") < F.col("kept_until"))).alias("local_plays"),
        F.count_if(is_used).alias("used"),
        F.sum(F.when(is_used, F.col("size_bytes"))).alias("used_bytes"),
    )
    totals = requests.groupBy("reason").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(is_download).alias("downloads"),
        F.sum(F.when(is_download, F.col("size_bytes"))).alias("total_bytes"),
    )
    rule_metrics = totals.join(usage, "reason", "left").fillna(0)
    return rule_metrics.select(
        *("reason", "requests", "failed", "downloads", "local_plays"),
        (F.col("downloads") - F.col("used")).alias("unused"),
        "total_bytes",
        (F.col("total_bytes") - F.col("used_bytes")).alias("unused_bytes"),
    )
