"""Queries on the download policy and the movie library."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.jobs import downloads as jobs
from medialytics.learning import thresholds
from medialytics.operators import catalog as titles
from medialytics.operators import decisions, movies, playback, requests, storage
from medialytics.plans.inputs import (
    AS_OF,
    read_completed_history,
    read_completed_plays,
    read_log_lines,
    read_stored_events,
)
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import publish, read_published
from medialytics.sources.tables import read_table, read_tables
from medialytics.streaming import downloads as live
from medialytics.workspace import materialize, make_unique_folder_uri


def smart_download_decisions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a download decision and its reason for each completed play."""
    common_args = (
        *read_tables(spark, data_dir, "catalog_titles", "viewers"),
        out or make_unique_folder_uri(spark, "decisions"),
        policy,
    )
    if (events := read_stored_events(spark, data_dir)) is not None:
        return jobs.decide_events(events, *common_args).select(*jobs.DECISION_COLUMNS)
    return jobs.decide_downloads(
        read_table(spark, data_dir, "playback_webhooks"), *common_args
    ).select(*jobs.DECISION_COLUMNS)


def issue_download_commands(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write a search command to the outbox for each approved movie that is neither local nor queued."""
    catalog, library = read_tables(spark, data_dir, "catalog_titles", "library_movies")
    download_decisions = decisions.apply_download_rules(
        _load_enriched_plays(spark, data_dir, policy, guests=False), policy
    )
    return jobs.issue_commands(
        download_decisions,
        catalog,
        library,
        out or make_unique_folder_uri(spark, "commands"),
        policy,
    )


def manage_download_requests(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = AS_OF,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Request movies using overrides and tuned thresholds, re-requesting after a failed download or an eviction."""
    out = out or make_unique_folder_uri(spark, "requests")
    library, viewers, history = read_tables(
        spark, data_dir, "library_movies", "viewers", "download_history"
    )
    tune_watch_thresholds(spark, data_dir, out, as_of, policy=policy)
    tuned_viewers = thresholds.apply_thresholds(
        viewers, read_published(spark, f"{out}/watch_thresholds")
    )
    plays = _load_enriched_plays(
        spark, data_dir, policy, library, guests=False, viewers=tuned_viewers
    )
    jobs.record_requests(history, out)
    return jobs.manage_requests(
        decisions.apply_rules_with_overrides(plays, policy).filter(
            decisions.is_download_approved()
        ),
        out,
    )


def review_download_rules(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report plays served from local disk and bytes never played for each download rule."""
    tables = read_tables(
        spark, data_dir, "download_history", "library_movies", "catalog_titles"
    )
    return requests.evaluate_download_rules(
        *tables, read_completed_history(spark, data_dir, policy)
    )


def pending_downloads(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the movies a policy would request, with reasons, without writing to the outbox."""
    library = read_table(spark, data_dir, "library_movies")
    download_decisions = decisions.apply_download_rules(
        _load_enriched_plays(spark, data_dir, policy, library, guests=False), policy
    )
    return decisions.get_pending_downloads(
        download_decisions.filter(decisions.is_download_approved())
    )


def unmanaged_titles(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return titles approved for download that must first be added to the movie manager."""
    catalog, library = read_tables(spark, data_dir, "catalog_titles", "library_movies")
    approved_titles = decisions.get_approved_titles(
        decisions.apply_download_rules(
            _load_enriched_plays(spark, data_dir, policy, guests=False), policy
        )
    )
    return decisions.unmanaged_titles(
        approved_titles,
        movies.match_titles_to_movies(catalog, library, policy),
        catalog,
    )


def evict_idle_movies(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = AS_OF,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Mark local movies past the idle limit (180 days by default) for eviction, except highly rated ones."""
    out = out or make_unique_folder_uri(spark, "evictions")
    catalog, library = read_tables(spark, data_dir, "catalog_titles", "library_movies")
    jobs.refresh_library(library, out)
    return jobs.evict_idle_movies(
        catalog, read_completed_history(spark, data_dir, policy), as_of, out, policy
    )


def relieve_disk_pressure(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    budget_bytes: int | None = None,
    as_of: datetime = AS_OF,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Evict the least used downloads until disk usage is within budget (by default 30% of total movie file size)."""
    out = out or make_unique_folder_uri(spark, "disk-pressure")
    catalog, library = read_tables(spark, data_dir, "catalog_titles", "library_movies")
    if budget_bytes is None:
        budget_bytes = (
            (
                library.filter("has_file").agg(F.sum(storage.size_or_zero())).first()[0]
                or 0
            )
            * 30
            // 100
        )
    jobs.refresh_library(library, out)
    completed_history = read_completed_history(spark, data_dir, policy)
    return jobs.relieve_disk_pressure(
        catalog, completed_history, budget_bytes, as_of, out, policy
    )


def replay_storage_policy(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate downloads and evictions over all plays, reporting daily disk usage and plays served from local disk."""
    download_decisions = decisions.apply_download_rules(
        _load_enriched_plays(spark, data_dir, policy), policy
    )
    return storage.replay_storage(download_decisions, as_of, policy=policy)


def rare_content(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Flag hard-to-find titles by edition, age and language, rating and votes, genre and seeders."""
    return titles.flag_rare_content(
        read_table(spark, data_dir, "catalog_titles"), policy.rarity
    )


def retention_tiers(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each completed play a retention tier: download immediately, after a rewatch, or never."""
    library = read_table(spark, data_dir, "library_movies")
    return decisions.retention_tiers(
        _load_enriched_plays(spark, data_dir, policy, library), policy
    )


def decisions_with_overrides(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return download decisions after applying per-title overrides and each user's excluded genres and threshold."""
    download_decisions = decisions.apply_rules_with_overrides(
        _load_enriched_plays(spark, data_dir, policy), policy
    )
    return download_decisions.select(
        "event_id", *playback.USER_ITEM_KEY, "download", "reason", "changed"
    )


def seeders_at_play_time(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Join each completed play to the latest seeder count as of its end time."""
    catalog = read_table(spark, data_dir, "catalog_titles")
    return titles.seeders_at_play_time(
        read_completed_plays(spark, data_dir, policy), catalog, policy.rarity
    )


def browse_catalog(
    spark: SparkSession,
    data_dir: str,
    item_type: str = "Movie",
    language: str = "ta",
    years: tuple[int, int] = (2000, 2025),
    limit: int = 20,
) -> DataFrame:
    """Return the top-rated titles for an item type, language and year range."""
    return titles.browse(
        read_table(spark, data_dir, "catalog_titles"), item_type, language, years, limit
    )


def missing_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return managed movies with no file and no download in progress."""
    return movies.missing_media(read_table(spark, data_dir, "library_movies"))


def downloaded_not_rewatched(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return movies that have not been watched since they were downloaded."""
    library, catalog = read_tables(spark, data_dir, "library_movies", "catalog_titles")
    return movies.downloaded_not_rewatched(
        library, catalog, read_completed_history(spark, data_dir, policy), policy
    )


def storage_savings(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the disk space the download rules save compared with storing every watched title."""
    return decisions.compute_storage_savings(
        decisions.apply_download_rules(
            _load_enriched_plays(spark, data_dir, policy), policy
        )
    )


def weekly_download_summary(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate downloaded movies and bytes by week, with a running total of disk usage."""
    return movies.weekly_download_summary(
        read_table(spark, data_dir, "library_movies"), policy
    )


def threshold_what_if(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Simulate stricter and looser thresholds over all plays to compare their storage usage."""
    plays_with_counts = playback.rolling_watch_count(
        read_completed_plays(spark, data_dir, policy), policy
    )
    return decisions.simulate_thresholds(
        plays_with_counts,
        *read_tables(spark, data_dir, "catalog_titles", "viewers"),
        policy=policy,
    )


def tune_watch_thresholds(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = AS_OF,
    last_tuned: datetime | None = None,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Raise the rewatch threshold for users whose downloads go unwatched, and lower it for those who watch them."""
    catalog, library, viewers = read_tables(
        spark, data_dir, "catalog_titles", "library_movies", "viewers"
    )
    completed_history = read_completed_history(spark, data_dir, policy)
    attributed_downloads = thresholds.attribute_downloads(
        completed_history, catalog, library, viewers, as_of, policy
    )
    tuned_thresholds = thresholds.tune_thresholds(
        attributed_downloads, viewers, as_of, last_tuned, policy=policy
    )
    return publish(
        tuned_thresholds,
        f"{out or make_unique_folder_uri(spark, 'thresholds')}/watch_thresholds",
    )


def _load_enriched_plays(
    spark: SparkSession,
    data_dir: str,
    policy: DownloadPolicy,
    library: DataFrame | None = None,
    guests: bool = True,
    viewers: DataFrame | None = None,
) -> DataFrame:
    """Load completed plays enriched with rolling watch counts and title and viewer metadata.

    If ``guests`` is false, guest plays are filtered out before counting.
    """
    viewers = read_table(spark, data_dir, "viewers") if viewers is None else viewers
    plays = read_completed_plays(spark, data_dir, policy)
    plays_with_counts = playback.rolling_watch_count(
        plays if guests else playback.tracked_plays(plays, viewers), policy
    )
    enriched_titles = decisions.enrich_titles(
        read_table(spark, data_dir, "catalog_titles"), library, policy
    )
    return decisions.enrich_plays(plays_with_counts, enriched_titles, viewers)
