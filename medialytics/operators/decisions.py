"""Download decisions for completed plays, and the storage that the rules save."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of, first_match, contains_any, holds
from medialytics.functions.numbers import percent
from medialytics.functions.times import format_utc_timestamp
from medialytics.operators.catalog import add_title_flags
from medialytics.operators.joins import lookup_join
from medialytics.operators.movies import is_queued, match_titles_to_movies
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.ranking import first_per_key
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.logs import ITEM_MARKER, REASON_MARKER, REJECTED, TRIGGERED

STREAM_ONLY = "stream_only"

# User-facing message for each reason code.
MESSAGES = {
    "classic": "IMDb ≥{classic_rating} (classic)",
    "rare": "Rare/special content",
    "family": "Family/kids content",
    "rewatch": "Rewatched %d times",
    STREAM_ONLY: "One-time watch",
}


def enrich_titles(
    catalog: DataFrame,
    library: DataFrame | None = None,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add the title flags used by the download rules and, if a library is given, the managed movie's columns."""
    titles = add_title_flags(catalog, policy)
    return (
        titles
        if library is None
        else titles.join(
            match_titles_to_movies(catalog, library, policy), "item_id", "left"
        )
    )


def enrich_plays(plays: DataFrame, titles: DataFrame, viewers: DataFrame) -> DataFrame:
    """Add the columns of :func:`enrich_titles` and the user's settings without dropping or duplicating plays.

    Columns not selected downstream are pruned, so they are never read or shuffled.
    """
    user_settings = viewers.select(
        "user_id", "tracked", "watch_threshold", "excluded_genres"
    )
    enriched = lookup_join(
        lookup_join(plays, titles, ["item_id"]), user_settings, ["user_id"]
    )
    return enriched.fillna(
        {flag: False for flag in ("tracked", "is_local") if flag in enriched.columns}
    )


def apply_download_rules(
    enriched: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``reason``, ``download`` and ``message`` to enriched plays that have a ``watch_count``."""
    reason = F.col("reason")
    cases = {
        text.format(classic_rating=policy.classic_rating): reason == code
        for code, text in MESSAGES.items()
    }
    message = F.when(
        reason == "rewatch", F.format_string(MESSAGES["rewatch"], "watch_count")
    )
    return enriched.withColumn(
        "reason", _decision_reason(policy, policy.watch_threshold)
    ).withColumns(
        {
            "download": reason != STREAM_ONLY,
            "message": message.otherwise(first_match(cases)),
        }
    )


def apply_rules_with_overrides(
    enriched: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the rules with overrides, in order: manual title rule, user's excluded genres, user's watch threshold.

    Adds ``reason``, ``download`` and ``changed``, which flags decisions that differ from those without overrides.
    """
    reason = first_match(
        {
            "title_always": F.col("manual_rule") == "always",
            "title_never": F.col("manual_rule") == "never",
            "genre_excluded": F.arrays_overlap("genres", "excluded_genres"),
        },
        _decision_reason(
            policy, F.coalesce("watch_threshold", F.lit(policy.watch_threshold))
        ),
    )
    download = ~F.col("reason").isin("title_never", "genre_excluded", STREAM_ONLY)
    baseline = _decision_reason(policy, policy.watch_threshold) != STREAM_ONLY
    return enriched.withColumn("reason", reason).withColumns(
        {"download": download, "changed": download != baseline}
    )


def retention_tiers(
    enriched: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Assign tiers by the stricter policy for tracked users' movies: 1 instant, 2 after a rewatch, 3 stream only."""
    eligible = F.col("tracked") & (F.col("item_type") == "Movie")
    instant = is_instant_download(policy) | contains_any("tags", [policy.favorite_tag])
    rewatched = (F.col("watch_count") >= policy.watch_threshold) & (
        F.col("rating") >= policy.rewatch_rating
    )
    tier = first_match({1: eligible & instant, 2: eligible & rewatched}, 3)
    return enriched.select(
        "event_id", *USER_ITEM_KEY, "watch_count", tier.alias("tier")
    )


def is_instant_download(policy: DownloadPolicy = DEFAULT_POLICY) -> Column:
    """Return whether a title is downloaded on its first completed play, regardless of the user."""
    return holds(
        any_of(_instant_rules(policy.classic_rating, policy.rare_enabled).values())
    )


def instant_download_reason(policy: DownloadPolicy = DEFAULT_POLICY) -> Column:
    """Return the reason a title is downloaded on its first completed play, or null."""
    return first_match(_instant_rules(policy.classic_rating, policy.rare_enabled))


def is_download_approved() -> Column:
    """Return whether the decision is to download and the user is tracked (not a guest)."""
    return F.col("download") & F.col("tracked")


def is_requestable() -> Column:
    """Return whether a title has a managed movie that is neither local nor queued."""
    return F.col("movie_id").isNotNull() & ~F.col("is_local") & ~is_queued()


def get_approved_titles(decisions: DataFrame) -> DataFrame:
    """Return the earliest approved decision for each title."""
    approved = decisions.filter(is_download_approved()).select(
        "item_id", "event_id", "ts", "reason"
    )
    return first_per_key(approved, ["item_id"], ["ts", "event_id"])


def get_pending_downloads(approved: DataFrame) -> DataFrame:
    """Return the earliest decision for each requestable movie, given approved decisions with movie columns."""
    earliest = first_per_key(
        approved.filter(is_requestable()), ["movie_id"], ["ts", "event_id"]
    )
    return earliest.select(
        "movie_id", "event_id", F.col("ts").alias("requested_at"), "reason"
    )


def unmanaged_titles(
    approved: DataFrame, movies: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return approved titles that cannot be requested because the library has no matching movie."""
    metadata = catalog.select("item_id", "title", "item_type", "release_year")
    unmanaged = approved.join(movies, "item_id", "left_anti").join(
        metadata, "item_id", "left"
    )
    return unmanaged.select(*metadata.columns, F.col("ts").alias("chosen_at"), "reason")


def format_decision_logs(decisions: DataFrame) -> DataFrame:
    """Format each decision as a timestamped line for the log reports. Titles are sanitised to avoid false triggers."""
    title = F.regexp_replace(
        F.coalesce("title", "item_id"),
        TRIGGERED.replace(" ", r"\s+"),
        TRIGGERED.lower(),
    )
    triggered = F.concat(F.lit(f"{TRIGGERED}: "), title, F.lit(ITEM_MARKER), "item_id")
    outcome = F.when(F.col("download"), triggered).otherwise(
        F.concat(F.lit(f"{REJECTED}: "), title)
    )
    line = F.concat(
        format_utc_timestamp("ts"),
        F.lit(" INFO "),
        outcome,
        F.lit(f" - {REASON_MARKER}"),
        "message",
    )
    return decisions.select(F.regexp_replace(line, r"[\r\n]+", " ").alias("value"))


def compute_storage_savings(decisions: DataFrame) -> DataFrame:
    """Compare the titles and bytes stored under the rules with storing every watched title."""
    titles = decisions.groupBy("item_id", "size_bytes").agg(
        F.bool_or("download").alias("kept")
    )
    return titles.agg(
        F.count("*").alias("watched_titles"), *_savings_aggregates(F.col("kept"))
    )


def simulate_thresholds(
    counted_plays: DataFrame,
    catalog: DataFrame,
    viewers: DataFrame,
    watch_thresholds: Sequence[int] = (1, 2, 3),
    classic_ratings: Sequence[float] = (8.5, 9.0),
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate storage usage for each combination of thresholds, with the rare rule enabled and disabled.

    Plays are pre-aggregated to one row per title, so the parameter grid is expanded per title rather than per play.
    """
    plays = lookup_join(
        counted_plays, viewers.select("user_id", "tracked"), ["user_id"]
    )
    rewatches = [
        F.count_if(F.col("tracked") & (F.col("watch_count") >= threshold))
        for threshold in watch_thresholds
    ]
    titles = plays.groupBy("item_id").agg(
        F.count("*").alias("plays"), F.array(*rewatches).alias("rewatches")
    )
    # A placeholder title ensures every combination has an output row even if there are no plays.
    placeholder = counted_plays.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("plays")
    )
    titles = titles.join(
        add_title_flags(catalog, policy), "item_id", "left"
    ).unionByName(placeholder, True)

    param_names = ("watch_threshold", "classic_rating", "rare_enabled")
    combinations = product(watch_thresholds, map(float, classic_ratings), (True, False))
    grid = F.array(*(F.struct(*map(F.lit, params)) for params in combinations))
    instant = any_of(
        _instant_rules(F.col("classic_rating"), F.col("rare_enabled")).values()
    )
    threshold_index = F.array_position(
        F.lit(list(watch_thresholds)), F.col("watch_threshold")
    ).cast("int")
    triggered = F.when(instant, F.col("plays")).otherwise(
        F.element_at("rewatches", threshold_index)
    )
    return (
        titles.select("*", F.inline(grid).alias(*param_names))
        .withColumn("triggered", F.coalesce(triggered, F.lit(0)))
        .groupBy(*param_names)
        .agg(
            F.sum("triggered").alias("triggered_plays"),
            *_savings_aggregates(F.col("triggered") > 0),
        )
        .drop("bytes_all")
    )


def _instant_rules(
    classic_rating: Column | float, rare_enabled: Column | bool
) -> dict[str, Column]:
    return {
        "classic": F.col("rating") >= classic_rating,
        "rare": F.col("is_rare") & rare_enabled,
        "family": F.col("is_family"),
    }


def _decision_reason(policy: DownloadPolicy, watch_threshold: Column | int) -> Column:
    rewatch = F.col("tracked") & (F.col("watch_count") >= watch_threshold)
    rules = _instant_rules(policy.classic_rating, policy.rare_enabled) | {
        "rewatch": rewatch
    }
    return first_match(rules, STREAM_ONLY)


def _savings_aggregates(is_kept: Column) -> list[Column]:
    bytes_all = F.coalesce(F.sum("size_bytes"), F.lit(0))
    bytes_kept = F.coalesce(F.sum(F.when(is_kept, F.col("size_bytes"))), F.lit(0))
    return [
        F.count_if(is_kept).alias("kept_titles"),
        bytes_all.alias("bytes_all"),
        bytes_kept.alias("bytes_kept"),
        percent(bytes_all - bytes_kept, bytes_all).alias("saved_pct"),
    ]
