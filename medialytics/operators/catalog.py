"""Catalog transformations: rarity flags, point-in-time seeder counts and browsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of, contains_any, holds
from medialytics.functions.text import normalize_text
from medialytics.operators.ranking import top
from medialytics.operators.running import as_of
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy, RarityRules


def build_rarity_flags(rules: RarityRules) -> dict[str, Column]:
    """Build the five rarity flag expressions for a catalog row. Each is false when its input is null."""
    title = F.lower("title")
    latest_check = F.array_max(_valid_seeder_checks())
    flags = {
        "special_edition": any_of(
            title.contains(keyword) for keyword in rules.edition_keywords
        ),
        "old_foreign": (F.col("release_year") < rules.old_before_year)
        & ~normalize_text("lang").isin(rules.home_language, ""),
        "hidden_gem": (F.col("rating") >= rules.gem_rating)
        & (F.col("votes") < rules.gem_votes_below),
        "rare_genre": contains_any("genres", rules.genres),
        "few_seeders": latest_check["seeders"] < rules.seeders_below,
    }
    return {name: holds(flag) for name, flag in flags.items()}


def flag_rare_content(
    catalog: DataFrame, rules: RarityRules = DEFAULT_POLICY.rarity
) -> DataFrame:
    """Return each title's rarity flags and ``is_rare``, which is true if any flag is set."""
    flags = build_rarity_flags(rules)
    return catalog.withColumns(flags).select(
        "item_id", *flags, any_of(map(F.col, flags)).alias("is_rare")
    )


def add_title_flags(
    catalog: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``is_rare`` and ``is_family`` to the catalog, so they are computed once per title rather than per play."""
    return catalog.withColumns(
        {
            "is_rare": any_of(build_rarity_flags(policy.rarity).values()),
            "is_family": contains_any("genres", policy.family_genres),
        }
    )


def seeders_at_play_time(
    plays: DataFrame, catalog: DataFrame, rules: RarityRules = DEFAULT_POLICY.rarity
) -> DataFrame:
    """As-of join each play to its title's latest seeder check at or before the play time."""
    checks = catalog.select(
        "item_id", F.inline(_valid_seeder_checks())
    ).withColumnRenamed("checked_at", "ts")
    return as_of(
        plays.select("event_id", "ts", "item_id"), checks, ["item_id"], "ts", "check"
    ).select(
        "event_id",
        "ts",
        "item_id",
        F.col("check.ts").alias("checked_at"),
        F.col("check.seeders").alias("seeders"),
        holds(F.col("check.seeders") < rules.seeders_below).alias("few_seeders"),
    )


def browse(
    catalog: DataFrame,
    item_type: str | None = None,
    language: str | None = None,
    year_range: tuple[int, int] | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the top-rated titles that match the given filters."""
    if item_type is not None:
        catalog = catalog.filter(F.col("item_type") == item_type)
    if language is not None:
        catalog = catalog.filter(
            normalize_text("lang") == normalize_text(F.lit(language))
        )
    if year_range is not None:
        catalog = catalog.filter(F.col("release_year").between(*year_range))
    top_rated = top(
        catalog.select("item_id", "title", "release_year", "rating"),
        [F.desc("rating"), "item_id"],
        limit,
    )
    return top_rated.select("item_id", "place", "title", "release_year", "rating")


def _valid_seeder_checks() -> Column:
    return F.filter(
        "seeder_checks",
        lambda check: check["checked_at"].isNotNull() & check["seeders"].isNotNull(),
    )
