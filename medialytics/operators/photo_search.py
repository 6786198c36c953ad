"""Exact embedding search within each user's own photos.

Each owner's photos are split into blocks, and their saved searches are replicated to every block. Each task emits
only its top matches, so a very large library is never collected into a single task.

Embeddings from different models are not comparable. A stored library tags the embeddings it generates with a
``model_version``; its initial embeddings and the saved searches are unversioned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import pushdown_barrier
from medialytics.functions.vectors import (
    FACE_DIMENSIONS,
    PHOTO_DIMENSIONS,
    dot,
    is_valid_vector,
)
from medialytics.operators.joins import many_to_many_join, lookup_join
from medialytics.operators.ranking import top_per_key

SEARCH_KEY = ("user_id", "search_no")


def get_photo_embeddings(
    assets: DataFrame, model_version: str | None = None
) -> DataFrame:
    """Return assets with a valid ``embedding`` from the given model version."""
    valid_assets = _filter_by_model_version(assets, model_version).filter(
        is_valid_vector("embedding", PHOTO_DIMENSIONS)
    )
    return valid_assets.select("asset_id", "owner_id", "embedding")


def get_face_embeddings(
    assets: DataFrame, model_version: str | None = None
) -> DataFrame:
    """Return a model version's valid face embeddings. ``face_no`` is the 1-based index among all of an asset's faces."""
    exploded_faces = F.posexplode("faces.embedding").alias("position", "embedding")
    faces = _filter_by_model_version(assets, model_version).select(
        "asset_id", "owner_id", exploded_faces
    )
    valid_faces = faces.filter(is_valid_vector("embedding", FACE_DIMENSIONS))
    return valid_faces.select(
        "asset_id", (F.col("position") + 1).alias("face_no"), "owner_id", "embedding"
    )


def get_saved_searches(viewers: DataFrame, kind: str, dimensions: int) -> DataFrame:
    """Return valid ``kind`` searches: ``user_id``, ``search_no`` (numbered across all kinds) and query vector ``probe``."""
    searches = viewers.select(
        "user_id", F.posexplode("searches").alias("position", "search")
    )
    valid_searches = searches.filter(
        (F.col("search.kind") == kind) & is_valid_vector("search.embedding", dimensions)
    )
    return valid_searches.select(
        "user_id", F.col("position") + 1, "search.embedding"
    ).toDF(*SEARCH_KEY, "probe")


def get_top_matches(scored: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar assets for each search."""
    top_matches = top_per_key(scored, SEARCH_KEY, [F.desc("similarity"), "asset_id"], k)
    return top_matches.select(*SEARCH_KEY, "place", "asset_id", "similarity")


def semantic_search(assets: DataFrame, viewers: DataFrame, k: int = 10) -> DataFrame:
    """Return the user's ``k`` most similar photos for each saved text search."""
    return get_top_matches(
        _score_cosine_similarity(
            get_photo_embeddings(assets), viewers, "text", PHOTO_DIMENSIONS
        ),
        k,
    )


def face_search(
    assets: DataFrame, viewers: DataFrame, min_similarity: float = 0.7, k: int = 20
) -> DataFrame:
    """Return the user's top ``k`` photos per face search, ranked by their best face match of at least ``min_similarity``."""
    scored_faces = _score_cosine_similarity(
        get_face_embeddings(assets), viewers, "face", FACE_DIMENSIONS
    )
    matches = scored_faces.filter(F.col("similarity") >= min_similarity)
    return get_top_matches(
        matches.groupBy(*SEARCH_KEY, "asset_id").agg(
            F.max("similarity").alias("similarity")
        ),
        k,
    )


def search_by_label(labels: DataFrame, viewers: DataFrame, k: int = 10) -> DataFrame:
    """Return the user's top ``k`` photos per saved text search, ranked by the best label matching a search word.

    ``labels`` has ``owner_id``, ``checksum``, ``label`` and ``score``. Matching is case-insensitive. Every result is
    also in the top ``k`` of its best matching label, so each label is pruned to ``k`` photos before the join.
    """
    searches = viewers.select(
        "user_id", F.posexplode("searches").alias("position", "search")
    )
    search_words = searches.filter(F.col("search.kind") == "text").select(
        "user_id",
        (F.col("position") + 1).alias("search_no"),
        F.explode(
            F.array_distinct(F.array_remove(F.split(F.lower("search.phrase"), " "), ""))
        ).alias("word"),
    )
    photo_labels = labels.select(
        F.col("owner_id").alias("user_id"),
        F.lower("label").alias("word"),
        "checksum",
        "score",
    )

    def get_top_photos(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        photos = df.groupBy(*keys, "checksum").agg(F.max("score").alias("score"))
        return top_per_key(photos, keys, [F.desc("score"), "checksum"], k)

    return get_top_photos(
        lookup_join(
            search_words,
            get_top_photos(photo_labels, ["user_id", "word"]),
            ["user_id", "word"],
            "inner",
        ),
        SEARCH_KEY,
    )


def _filter_by_model_version(assets: DataFrame, model_version: str | None) -> DataFrame:
    version_col = (
        F.col("model_version") if "model_version" in assets.columns else F.lit(None)
    )
    return assets.filter(version_col.eqNullSafe(model_version))


def _score_cosine_similarity(
    embeddings: DataFrame, viewers: DataFrame, kind: str, dimensions: int
) -> DataFrame:
    """Compute the cosine similarity of each embedding to its owner's searches. Each squared norm is computed once."""
    searches = get_saved_searches(viewers, kind, dimensions).withColumns(
        {
            "owner_id": F.col("user_id"),
            "probe_square": dot("probe", "probe", dimensions),
        }
    )
    with_squared_norms = embeddings.withColumn(
        "square", dot("embedding", "embedding", dimensions)
    )
    cosine = dot("embedding", "probe", dimensions) / F.sqrt(
        F.col("square") * F.col("probe_square")
    )
    return many_to_many_join(searches, with_squared_norms, ["owner_id"]).select(
        *SEARCH_KEY, "asset_id", pushdown_barrier(cosine).alias("similarity")
    )
