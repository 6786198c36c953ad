"""Predict the probability that a first watch is repeated within the rewatch window."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.times import add_duration
from medialytics.operators.catalog import add_title_flags
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.ranking import top_per_key
from medialytics.operators.running import with_running_aggregates
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.store import RevisionLog, publish

# Smoothing prior: a user or title with no history starts at 2 rewatches in 10 first watches.
_PRIOR_REPEATS, _PRIOR_WATCHES = 2, 10
_PROBABILITY_STEPS = 10_000


def predict_rewatch(
    completed: DataFrame,
    catalog: DataFrame,
    cutoff: datetime,
    as_of: datetime,
    out: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on labels known by ``cutoff`` and score the first watches from then on.

    Writes ``model``, ``predictions`` and ``quality`` under ``out``. ``rewatched`` is null where the
    rewatch window is still open at ``as_of``.
    """
    first_watched_at = F.col("first_watched_at")
    window = policy.rewatch_window
    examples = workspace.materialize(
        build_first_watch_features(completed, catalog, policy)
    )
    train(
        examples.filter(first_watched_at < add_duration(F.lit(cutoff), -window)),
        f"{out}/model",
    )
    scored = score(examples.filter(first_watched_at >= F.lit(cutoff)), f"{out}/model")
    label = F.when(
        first_watched_at < add_duration(F.lit(as_of), -window), F.col("rewatched")
    ).alias("rewatched")
    predictions = publish(
        scored.select(*USER_ITEM_KEY, first_watched_at, "probability", label),
        f"{out}/predictions",
    )
    publish(quality(predictions), f"{out}/quality", "json")
    return predictions


def build_first_watch_features(
    completed: DataFrame, catalog: DataFrame, policy: DownloadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per user and title, with the ``rewatched`` label and ``features`` as of the first watch."""
    played_at = F.col("played_at")
    first_watched_at = F.min(played_at)
    second_watched_at = F.max(F.when(F.col("place") == 2, played_at))
    first_watches = workspace.materialize(
        top_per_key(completed, USER_ITEM_KEY, [played_at], 2)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            first_watched_at.alias("first_watched_at"),
            F.when(
                second_watched_at
                <= add_duration(first_watched_at, policy.rewatch_window),
                second_watched_at,
            ).alias("repeated_at"),
        )
    )
    features = F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in _feature_columns()
        )
    )
    enriched = lookup_join(
        _with_rewatch_history(first_watches),
        add_title_flags(catalog, policy),
        ["item_id"],
    )
    return enriched.select(
        *USER_ITEM_KEY, "first_watched_at", "rewatched", features.alias("features")
    )


def train(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression and save it as a new model revision at ``path``."""
    spark = examples.sparkSession
    # One all-zero example per class acts as a weak prior and allows training on very little history.
    prior = spark.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("rewatched"),
        F.array_repeat(F.lit(0.0), len(_feature_columns())).alias("features"),
    )
    training_data = union_by_name([examples, prior]).select(
        F.col("rewatched").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    with RevisionLog(spark, path).new() as revision_path:
        LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4).fit(training_data).save(
            revision_path
        )


def score(examples: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` using the latest model saved at ``path``."""
    model = LogisticRegressionModel.load(
        RevisionLog(examples.sparkSession, path).latest()
    )
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *examples.drop("features").columns,
        vector_to_array("probability")[1].alias("probability"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and the Brier score over the labelled rows.

    Probabilities are first grouped into fine bins, so the curve is computed from a bounded number of rows.
    """
    probability = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins = (
        predictions.filter(F.col("rewatched").isNotNull())
        .groupBy(F.floor(probability * _PROBABILITY_STEPS).alias("bin"))
        .agg(
            F.count_if("rewatched").cast("double").alias("positives"),
            F.count_if(~F.col("rewatched")).cast("double").alias("negatives"),
            F.sum((probability - F.col("rewatched").cast("double")) ** 2).alias(
                "squared_error"
            ),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
        )
    )
    example_count = F.sum(positives + negatives)
    return bins.agg(
        F.coalesce(example_count.cast("bigint"), F.lit(0)).alias("pairs"),
        F.try_divide(F.sum(positives), example_count).alias("rewatch_rate"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(F.sum("squared_error"), example_count).alias("brier_score"),
    )


def _feature_columns() -> list[Column]:
    """Return the feature expressions, centred so that missing values can be imputed with zero."""
    rating = F.col("rating")
    return [
        F.when(rating.between(0, 10), rating - 7),
        F.log10("votes") - 4,
        F.col("is_family"),
        F.col("item_type") == "Episode",
        F.col("user_habit"),
        F.col("title_habit"),
    ]


def _with_rewatch_history(first_watches: DataFrame) -> DataFrame:
    """Add the user's and the title's smoothed rewatch rates as of each first watch, as log ratios to the prior."""
    unpivoted = first_watches.withColumns(
        {"user": F.col("user_id"), "title": F.col("item_id")}
    ).unpivot(first_watches.columns, ["user", "title"], "side", "side_id")
    watches = unpivoted.withColumns(
        {"at": F.col("first_watched_at"), "watches": F.lit(1)}
    )
    rewatches = unpivoted.select(
        "side", "side_id", F.col("repeated_at").alias("at"), F.lit(1).alias("repeats")
    ).dropna()
    events = union_by_name([watches, rewatches])
    running_totals = with_running_aggregates(
        events,
        ["side", "side_id"],
        ["at", *USER_ITEM_KEY],
        {"watches": F.sum, "repeats": F.sum},
    )
    smoothed_rate = (F.coalesce("repeats", F.lit(0)) + _PRIOR_REPEATS) / (
        F.col("watches") - 1 + _PRIOR_WATCHES
    )
    log_ratio = F.log(smoothed_rate * _PRIOR_WATCHES / _PRIOR_REPEATS)
    return (
        running_totals.filter(F.col("first_watched_at").isNotNull())
        .groupBy(
            *USER_ITEM_KEY,
            "first_watched_at",
            F.col("repeated_at").isNotNull().alias("rewatched"),
        )
        .agg(
            *(
                F.max(F.when(F.col("side") == side, log_ratio)).alias(f"{side}_habit")
                for side in ("user", "title")
            )
        )
    )
