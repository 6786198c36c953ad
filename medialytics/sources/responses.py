"""Read JSON responses exported from the media server, the movie manager and the history service.

A file contains one response per line or, with ``whole_files``, a single response. Unknown fields are
ignored, and duplicate fields take the last value. A response that does not match its schema, or is missing
an id, is rejected in full.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds, pushdown_barrier
from medialytics.sources.strict_json import is_json, parse_standard_json
from medialytics.workspace import materialize

ITEM_RESPONSE_SCHEMA = """struct<
    Id: string, Name: string, ProductionYear: int, CommunityRating: double, Genres: array<string>>"""
USER_ITEM_RESPONSE_SCHEMA = """struct<
    lookup_id: bigint, user_id: string, item_id: string, fetched_at: timestamp,
    UserData: struct<PlayCount: bigint, IsFavorite: boolean>>"""
MOVIES_RESPONSE_SCHEMA = """array<struct<
    id: bigint, title: string, year: int, path: string, hasFile: boolean, tags: array<string>>>"""
HISTORY_RESPONSE_SCHEMA = """struct<
    lookup_id: bigint, user_id: string, item_id: string, fetched_at: timestamp,
    plays: array<struct<timestamp: timestamp, playDuration: bigint, percentWatched: double>>>"""

# A lookup response does not identify its subject, so the export wraps it in an envelope with these fields.
_ENVELOPE_FIELDS = ("lookup_id", "user_id", "item_id", "fetched_at")


class ParsedResponses(NamedTuple):
    """Typed rows from valid responses, and rejected responses as ``source_file``, ``response`` and ``error``."""

    rows: DataFrame
    rejected: DataFrame


def read_items(
    spark: SparkSession, path: str, whole_files: bool = False
) -> ParsedResponses:
    """Read the media server's titles."""
    valid, rejected = _read(
        spark,
        path,
        ITEM_RESPONSE_SCHEMA,
        lambda body: body["Id"].isNotNull(),
        whole_files,
    )
    items = valid.select(
        F.col("body.Id").alias("item_id"),
        F.col("body.Name").alias("title"),
        F.col("body.ProductionYear").alias("release_year"),
        F.col("body.CommunityRating").alias("rating"),
        F.col("body.Genres").alias("genres"),
        "exported",
    )
    return ParsedResponses(items, rejected)


def read_user_items(
    spark: SparkSession, path: str, whole_files: bool = False
) -> ParsedResponses:
    """Read the media server's play counts and favourite flags, one row per lookup."""
    valid, rejected = _read(
        spark, path, USER_ITEM_RESPONSE_SCHEMA, _has_envelope, whole_files
    )
    lookups = valid.select("body.*").select(
        *_ENVELOPE_FIELDS,
        F.col("UserData.PlayCount").alias("play_count"),
        F.col("UserData.IsFavorite").alias("is_favorite"),
    )
    return ParsedResponses(lookups, rejected)


def read_movies(
    spark: SparkSession, path: str, whole_files: bool = False
) -> ParsedResponses:
    """Read the movie manager's library. Each response is an array of movies."""

    def has_movie_ids(body: Column) -> Column:
        return F.forall(body, lambda movie: movie["id"].isNotNull())

    valid, rejected = _read(
        spark, path, MOVIES_RESPONSE_SCHEMA, has_movie_ids, whole_files
    )
    column_names = ("movie_id", "title", "release_year", "folder", "has_file", "tags")
    return ParsedResponses(
        valid.select(F.inline("body").alias(*column_names), "exported"), rejected
    )


def read_watch_history(
    spark: SparkSession, path: str, whole_files: bool = False
) -> ParsedResponses:
    """Read the history service's responses into the ``watch_lookups`` columns used to build the history."""

    def rename_play_fields(play: Column) -> Column:
        return F.struct(
            play["timestamp"].alias("played_at"),
            play["playDuration"].alias("play_ms"),
            play["percentWatched"].alias("percent_watched"),
        )

    valid, rejected = _read(
        spark, path, HISTORY_RESPONSE_SCHEMA, _has_envelope, whole_files
    )
    return ParsedResponses(
        valid.select("body.*").withColumn(
            "plays", F.transform("plays", rename_play_fields)
        ),
        rejected,
    )


def _has_envelope(body: Column) -> Column:
    return F.least(*(body[name].isNotNull() for name in _ENVELOPE_FIELDS))


def _read(
    spark: SparkSession,
    path: str,
    schema: str,
    has_required_ids: Callable[[Column], Column],
    whole_files: bool,
) -> tuple[DataFrame, DataFrame]:
    """Parse responses once and split them into valid (``body``, plus ``exported`` for file ordering) and rejected."""
    text = F.col("value")
    # Wrap the response in an object so that any JSON shape can report type errors in the corrupt record column, "unfit".
    parsed = parse_standard_json(
        F.concat(F.lit('{"body":'), text, F.lit("}")),
        f"body {schema}, unfit string",
        columnNameOfCorruptRecord="unfit",
        timeZone="UTC",
    )
    body = F.col("parsed.body")
    error = first_match(
        {
            "malformed": ~is_json(text),
            "wrong_type": F.col("parsed.unfit").isNotNull() | body.isNull(),
            "missing_id": ~holds(has_required_ids(body)),
        }
    )
    responses = (
        spark.read.text(path, wholetext=whole_files, recursiveFileLookup=True)
        .filter(text.rlike(r"\S"))
        .select(
            text,
            F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(
                "exported"
            ),
        )
        .withColumn("parsed", pushdown_barrier(parsed))
        .withColumn("error", error)
    )
    has_error = F.col("error").isNotNull()
    responses = materialize(
        responses.select(
            body, "exported", F.when(has_error, text).alias("response"), "error"
        )
    )
    rejected = responses.filter(has_error).select(
        F.col("exported.file_path").alias("source_file"), "response", "error"
    )
    return responses.filter(~has_error).select("body", "exported"), rejected
