"""Local storage: eviction planning under a disk budget, and simulation of disk usage over time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, contains_any, holds
from medialytics.functions.text import normalize_text
from medialytics.functions.times import to_micros, time_bucket_index, utc_date
from medialytics.operators.catalog import add_title_flags
from medialytics.operators.decisions import is_download_approved
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.movies import TITLE_JOIN_KEY, is_local, with_title_join_key
from medialytics.operators.running import with_running_aggregates
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.workspace import materialize

DOWNLOAD_TIME = timedelta(minutes=20)

_MAX_LONG = 2**63 - 1


def size_or_zero() -> Column:
    """Return ``size_bytes``, treating null or negative values as 0."""
    return F.greatest("size_bytes", F.lit(0))


def build_eviction_plan(
    library: DataFrame,
    catalog: DataFrame,
    completed_plays: DataFrame,
    budget_bytes: int,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign each local movie an ``action`` to bring disk usage down to ``budget_bytes``.

    Favourites, classics and rare titles are ``protected``. The rest are ranked (``place``) by fewest plays since
    import, then largest size, and are evicted in that order while usage exceeds the budget.
    """
    titles = with_title_join_key(add_title_flags(catalog, policy))
    is_classic_or_rare = F.bool_or(
        (F.col("rating") >= policy.classic_rating) | F.col("is_rare")
    ).alias("precious")
    local_movies = library.filter(is_local(policy)).withColumns(
        {"_title": normalize_text("title"), "size_bytes": size_or_zero()}
    )
    movies = lookup_join(
        local_movies,
        titles.groupBy(*TITLE_JOIN_KEY).agg(is_classic_or_rare),
        TITLE_JOIN_KEY,
    ).select(
        *(*TITLE_JOIN_KEY, "movie_id", "size_bytes"),
        F.col("imported_at").alias("at"),
        (holds("precious") | contains_any("tags", [policy.favorite_tag])).alias(
            "protected"
        ),
    )
    # Count plays since import with a reverse running sum, avoiding join fan-out when many copies share a title.
    plays = lookup_join(
        completed_plays, titles.select("item_id", *TITLE_JOIN_KEY), ["item_id"], "inner"
    )
    timeline = union_by_name(
        [
            movies,
            plays.select(
                *TITLE_JOIN_KEY, F.col("played_at").alias("at"), F.lit(1).alias("plays")
            ),
        ]
    )
    play_counts = with_running_aggregates(
        timeline,
        TITLE_JOIN_KEY,
        [F.desc_nulls_last("at"), F.asc_nulls_last("movie_id")],
        {"plays": F.sum},
    )
    play_counts = materialize(
        play_counts.filter(F.isnotnull("movie_id")).fillna({"plays": 0})
    )

    candidates = play_counts.withColumns(
        {"place": F.lit(1), "freed": F.col("size_bytes")}
    )
    eviction_order = ["plays", F.desc("size_bytes"), "movie_id"]
    ranked = with_running_aggregates(
        candidates, ["protected"], eviction_order, {"place": F.sum, "freed": F.sum}
    )
    remaining_bytes = (play_counts.agg(F.sum("size_bytes")).first()[0] or 0) - F.col(
        "freed"
    )
    action = first_match(
        {
            "protected": F.col("protected"),
            "evict": remaining_bytes + F.col("size_bytes") > budget_bytes,
        },
        "keep",
    )
    return ranked.select(
        *("movie_id", "size_bytes", "plays"),
        action.alias("action"),
        F.when(~F.col("protected"), F.col("place")).alias("place"),
        F.when(action == "evict", remaining_bytes).alias("bytes_after"),
    )


def replay_storage(
    decisions: DataFrame,
    until: datetime,
    download_time: timedelta = DOWNLOAD_TIME,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate an initially empty disk and report downloads, evictions, usage and plays for each day before ``until``.

    A title cannot be evicted between two plays in a time bucket as wide as the idle limit. Plays are therefore
    pre-aggregated to one row per title and bucket, about two a year regardless of popularity, and only those rows
    are processed sequentially.
    """
    time_bucket = time_bucket_index("ts", policy.idle_limit).alias("stretch")
    title_cols = [
        "item_id",
        "size_bytes",
        holds(F.col("rating") >= policy.classic_rating).alias("classic"),
    ]
    plays = materialize(
        decisions.select(
            *title_cols,
            time_bucket,
            F.unix_micros("ts").alias("at"),
            is_download_approved().alias("chosen"),
        )
    )
    bucket_intervals = materialize(
        _compute_residency_intervals(
            plays, to_micros(download_time), to_micros(policy.idle_limit)
        )
    )

    is_local_play = holds(F.col("at") >= F.col("arrives"))
    plays_with_arrival = lookup_join(
        plays,
        bucket_intervals.select("item_id", "stretch", "arrives"),
        ["item_id", "stretch"],
    )
    on_disk = bucket_intervals.dropna(subset="arrives")
    residency_intervals = on_disk.groupBy("item_id", "size_bytes", "arrives").agg(
        F.max("due").alias("due")
    )
    events = union_by_name(
        [
            plays_with_arrival.select(
                "at",
                is_local_play.cast("int").alias("local_plays"),
                (~is_local_play).cast("int").alias("cloud_plays"),
            ),
            residency_intervals.selectExpr(
                "arrives AS at", "1 AS arrivals", "size_bytes AS added"
            ),
            residency_intervals.filter(F.col("due") < _MAX_LONG).selectExpr(
                "due AS at", "1 AS evictions", "-size_bytes AS added"
            ),
        ]
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in events.columns[1:]
    ]
    daily_totals = events.groupBy(utc_date(F.timestamp_micros("at")).alias("day")).agg(
        *totals
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("day")
    return daily_totals.filter(F.col("day") < utc_date(F.lit(until))).select(
        *("day", "local_plays", "cloud_plays", "arrivals", "evictions"),
        F.sum(F.col("arrivals") - F.col("evictions"))
        .over(running_window)
        .alias("titles_on_disk"),
        F.sum("added").over(running_window).alias("bytes_on_disk"),
    )


def _compute_residency_intervals(
    plays: DataFrame, download_micros: int, idle_micros: int
) -> DataFrame:
    """Compute the latest file's arrival (``arrives``) and eviction (``due``) times for each title and time bucket."""

    def append_interval(intervals: Column, bucket: Column) -> Column:
        previous = F.try_element_at(intervals, F.lit(-1))
        is_retained = bucket["first"] <= previous["due"]
        arrives_at = F.when(is_retained, previous["arrives"]).otherwise(
            bucket["chosen"] + download_micros
        )
        expires_at = F.when(F.col("classic"), _MAX_LONG).otherwise(
            F.greatest(arrives_at, bucket["last"]) + idle_micros
        )
        interval = {
            "stretch": bucket["stretch"],
            "arrives": arrives_at,
            "due": F.when(arrives_at.isNotNull(), expires_at),
        }
        return F.concat(
            intervals,
            F.array(F.struct(*(value.alias(name) for name, value in interval.items()))),
        )

    title_cols = ["item_id", "size_bytes", "classic"]
    buckets = plays.groupBy(*title_cols, "stretch").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min(F.when(F.col("chosen"), F.col("at"))).alias("chosen"),
    )
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("stretch", "first", "last", "chosen"))
    ).alias("stretches")
    empty_intervals = F.array().cast(
        "array<struct<stretch: bigint, arrives: bigint, due: bigint>>"
    )
    return (
        buckets.groupBy(*title_cols)
        .agg(sorted_buckets)
        .select(
            *title_cols,
            F.inline(F.aggregate("stretches", empty_intervals, append_interval)),
        )
    )
