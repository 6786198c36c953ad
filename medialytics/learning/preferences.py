"""User genre preferences and top-k recommendations of unseen titles.

This is a mixture model: a user picks a genre by preference, then a title within that genre by
popularity. A title's genre is the first one listed in the catalog. Preferences are the user's share of
watched titles per genre, smoothed towards the global distribution for users with little history.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.text import normalize_text
from medialytics.operators.joins import lookup_join
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.ranking import number_rows, top_per_key
from medialytics.sources.store import publish

# Weight of the global prior, as a pseudo-count of titles watched by the user.
PRIOR_TITLES = 4.0

_RANKS_PER_ROW = 10_000


class PreferenceModel(NamedTuple):
    """``titles``: each watched title's genre and its share of watchers, overall and within that genre.

    ``tastes``: the number of titles seen per user and genre. Rows with a null genre hold the user's total.
    """

    titles: DataFrame
    tastes: DataFrame


def learn_preferences(
    completed: DataFrame, catalog: DataFrame, cutoff: datetime, out: str, k: int = 10
) -> DataFrame:
    """Build recommendations from plays before ``cutoff`` and count hits against the held-out later plays.

    Writes ``model``, ``recommendations`` and ``quality`` under ``out``.
    """
    before_cutoff = F.col("played_at") < F.lit(cutoff)
    interactions = workspace.materialize(
        completed.groupBy(*USER_ITEM_KEY).agg(
            F.bool_or(before_cutoff).alias("seen"),
            F.bool_or(~before_cutoff).alias("hit"),
        )
    )
    seen = interactions.filter("seen").select(*USER_ITEM_KEY)
    fitted = fit(seen, catalog)
    model = PreferenceModel(
        *(
            publish(table, f"{out}/model/{name}")
            for name, table in fitted._asdict().items()
        )
    )
    recommendations = publish(recommend(model, seen, k), f"{out}/recommendations")
    metrics = recommendations.join(
        interactions.filter("hit"), list(USER_ITEM_KEY), "left"
    ).agg(
        F.count_if(F.col("place") == 1).alias("users"),
        F.count("*").alias("recommendations"),
        F.count("hit").alias("hits"),
    )
    publish(metrics, f"{out}/quality", "json")
    return recommendations


def fit(seen: DataFrame, catalog: DataFrame) -> PreferenceModel:
    """Fit the model on the distinct user-item pairs in ``seen``."""
    genres = catalog.select(
        "item_id", normalize_text(F.get(F.array_compact("genres"), 0)).alias("genre")
    )
    watcher_counts = seen.groupBy("item_id").agg(F.count("*").alias("watchers"))
    titles, metrics = workspace.materialize_with_metrics(
        watcher_counts.join(genres, "item_id", "left").fillna({"genre": ""}),
        watchers=F.sum("watchers"),
    )
    genre_totals = titles.groupBy("genre").agg(
        F.sum("watchers").alias("genre_watchers")
    )
    shares = lookup_join(titles, genre_totals, ["genre"]).select(
        "item_id",
        "genre",
        (F.col("watchers") / (metrics["watchers"] or 1)).alias("share"),
        (F.col("watchers") / F.col("genre_watchers")).alias("share_in_genre"),
    )
    user_genre_counts = (
        lookup_join(seen, titles, ["item_id"])
        .withColumn("genre", F.explode(F.array("genre", F.lit(None))))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("seen"))
    )
    return PreferenceModel(shares, user_genre_counts)


def score(candidates: DataFrame, model: PreferenceModel) -> DataFrame:
    """Score each candidate (a user and a ``model.titles`` row) by the probability that it is watched next."""
    user_totals = model.tastes.filter(F.col("genre").isNull()).select(
        "user_id", F.col("seen").alias("seen_in_all")
    )
    user_weight = F.coalesce("seen", F.lit(0)) * F.col("share_in_genre")
    probability = (user_weight + PRIOR_TITLES * F.col("share")) / (
        F.col("seen_in_all") + PRIOR_TITLES
    )
    enriched = lookup_join(
        lookup_join(candidates, model.tastes, ["user_id", "genre"]),
        user_totals,
        ["user_id"],
    )
    return enriched.select(*USER_ITEM_KEY, probability.alias("score"))


def recommend(model: PreferenceModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's exact top ``k`` unseen titles without cross joining users and titles.

    Scores increase with popularity within a genre, and depend only on popularity in genres the user never watched.
    Candidates can therefore be limited to the top ``k`` unseen titles in the overall ranking and in the ranking of
    each genre the user has watched. Their rank is at most ``k`` plus the number of titles seen in that ranking.
    """
    exploded_titles = model.titles.withColumn(
        "chart", F.explode(F.array("genre", F.lit(None)))
    )
    rankings = number_rows(
        exploded_titles, ["chart"], [F.desc("share"), "item_id"], "rank"
    )
    max_rank = F.col("seen") + k
    start = F.col("start")
    candidate_ranks = (
        model.tastes.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("user_id", "genre", "start")
        .withColumn(
            "rank",
            F.explode(F.sequence(start, F.least(start + _RANKS_PER_ROW - 1, max_rank))),
        )
        .select("user_id", F.col("genre").alias("chart"), "rank")
    )
    candidates = (
        lookup_join(candidate_ranks, rankings, ["chart", "rank"], "inner")
        .select("user_id", *model.titles.columns)
        .distinct()
    )
    scored = score(candidates.join(seen, list(USER_ITEM_KEY), "left_anti"), model)
    top_k = top_per_key(scored, ["user_id"], [F.desc("score"), "item_id"], k)
    return top_k.select("user_id", "place", "item_id", "score")
