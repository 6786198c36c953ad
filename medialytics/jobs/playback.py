"""Ingestion jobs for playback events, watch history and catalog exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.operators import history
from medialytics.operators.joins import union_by_name
from medialytics.operators.playback import USER_ITEM_KEY
from medialytics.operators.ranking import first_per_key
from medialytics.session import small_broadcasts
from medialytics.sources import responses
from medialytics.sources.store import AppendTable, UpsertTable, publish
from medialytics.sources.webhooks import parse_webhooks
from medialytics.workspace import cached, materialize

EVENT_SCHEMA = """
    event_id bigint, ts timestamp, event string, user_id string, user_name string, item_id string,
    runtime_ticks bigint, position_ticks bigint, play_method string, client_ip string, client string,
    device string"""
HISTORY_SCHEMA = """
    user_id string, item_id string, played_at timestamp, play_ms bigint, percent_watched double,
    lookup_id bigint, fetched_at timestamp, position int"""


def events_table(spark: SparkSession, out: str) -> AppendTable:
    """Return the table of valid playback events, partitioned by UTC day."""
    return AppendTable(spark, f"{out}/events", EVENT_SCHEMA, ["event_id"], day_of="ts")


def bad_messages_table(spark: SparkSession, out: str) -> AppendTable:
    """Return the quarantine table of messages that failed validation, with their error and raw payload."""
    schema = "event_id bigint, ts timestamp, error string, payload string"
    return AppendTable(spark, f"{out}/bad_messages", schema, ["event_id"])


def quarantine_messages(parsed: DataFrame, out: str) -> None:
    """Append invalid parsed webhooks to the quarantine table, skipping duplicates."""
    bad_messages_table(parsed.sparkSession, out).append_new(
        parsed.filter(F.col("error").isNotNull())
    )


@small_broadcasts
def store_webhooks(webhooks: DataFrame, out: str) -> None:
    """Append valid messages to the events table and quarantine the rest, skipping duplicates."""
    is_valid = F.col("error").isNull()
    parsed = parse_webhooks(webhooks).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    with cached(parsed) as messages:
        events_table(webhooks.sparkSession, out).append_new(messages.filter(is_valid))
        quarantine_messages(messages, out)


def ingest_webhooks(webhooks: DataFrame, out: str) -> DataFrame:
    """Store webhooks idempotently and return all stored events and quarantined messages."""
    spark = webhooks.sparkSession
    store_webhooks(webhooks, out)
    quarantined = parse_webhooks(bad_messages_table(spark, out).read())
    return union_by_name([events_table(spark, out).read(), quarantined.drop("payload")])


def history_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of each play's latest version and source lookup, partitioned by UTC day."""
    return UpsertTable(
        spark,
        f"{out}/watch_history",
        HISTORY_SCHEMA,
        history.PLAY_KEY,
        day_of="played_at",
    )


def untimed_plays_table(spark: SparkSession, out: str) -> AppendTable:
    """Return the table of plays excluded from the history because they have no timestamp."""
    return AppendTable(
        spark, f"{out}/untimed_plays", HISTORY_SCHEMA, ["lookup_id", "position"]
    )


def sync_history(lookups: DataFrame, out: str) -> None:
    """Upsert a batch of lookups into the history. The merge is idempotent and order-independent."""
    spark = lookups.sparkSession
    table = history_table(spark, out)
    plays = history.build_play_history(lookups)
    if table.exists():
        version = F.struct("fetched_at", "lookup_id")
        plays = materialize(plays)
        stored = table.read(table.touched_by(plays)).select(
            *table.key, version.alias("stored")
        )
        plays = materialize(
            plays.join(stored, list(table.key), "left").filter(
                F.col("stored").isNull() | (version > F.col("stored"))
            )
        )
    table.upsert(plays)
    untimed_plays_table(spark, out).append_new(
        history.explode_plays(lookups).filter(F.col("played_at").isNull())
    )


def load_history(
    spark: SparkSession, folder: str, out: str, whole_files: bool = False
) -> DataFrame:
    """Merge a folder of history service responses into the history and return each play's reconciliation status.

    Invalid responses are quarantined in ``bad_history_responses``.
    """
    lookups, rejected = responses.read_watch_history(spark, folder, whole_files)
    schema = "source_file string, response string, error string"
    AppendTable(
        spark, f"{out}/bad_history_responses", schema, ["source_file", "response"]
    ).append_new(rejected)
    lookups = materialize(
        first_per_key(
            lookups, ["lookup_id"], [F.desc("fetched_at"), *USER_ITEM_KEY, "plays"]
        )
    )
    sync_history(lookups, out)
    table = history_table(spark, out)
    return history.reconcile_plays(
        lookups, table.read(table.touched_by(history.explode_plays(lookups)))
    )


class CatalogTables(NamedTuple):
    """The latest item, user-item and movie records from the media server and the movie manager."""

    items: UpsertTable
    user_items: UpsertTable
    movies: UpsertTable

    @classmethod
    def at(cls, spark: SparkSession, out: str) -> "CatalogTables":
        item_schema = "item_id string, title string, release_year int, rating double, genres array<string>"
        user_item_schema = """
            user_id string, item_id string, play_count bigint, is_favorite boolean, fetched_at timestamp,
            lookup_id bigint"""
        movie_schema = """
            movie_id bigint, title string, release_year int, folder string, has_file boolean,
            tags array<string>"""
        return cls(
            UpsertTable(spark, f"{out}/items", item_schema, ["item_id"]),
            UpsertTable(spark, f"{out}/user_items", user_item_schema, USER_ITEM_KEY),
            UpsertTable(spark, f"{out}/movies", movie_schema, ["movie_id"]),
        )

    def entities(self) -> DataFrame:
        """Union the three tables, with an ``entity`` discriminator column."""

        def read_entity(
            name: str, table: UpsertTable, id_column: str, *columns
        ) -> DataFrame:
            key_columns = (
                F.lit(name).alias("entity"),
                F.col(id_column).cast("string").alias("entity_id"),
            )
            return table.read().select(*key_columns, *columns)

        title_columns = ("title", "release_year")
        entity_dfs = [
            read_entity(
                "item",
                self.items,
                "item_id",
                *title_columns,
                "rating",
                F.col("genres").alias("labels"),
            ),
            read_entity(
                "movie",
                self.movies,
                "movie_id",
                *title_columns,
                F.col("tags").alias("labels"),
                "folder",
                "has_file",
            ),
            read_entity(
                "user_item",
                self.user_items,
                "item_id",
                "user_id",
                "play_count",
                "is_favorite",
            ),
        ]
        combined = union_by_name(entity_dfs)
        return combined.select(
            "entity",
            "entity_id",
            "user_id",
            *combined.drop("entity", "entity_id", "user_id").columns,
        )


def load_exports(
    spark: SparkSession, folder: str, out: str, whole_files: bool = False
) -> CatalogTables:
    """Load the responses in ``items/``, ``user_items/`` and ``movies/`` under ``folder``.

    Records are deduplicated by key, keeping the latest export for items and movies and the latest
    lookup for user items. Invalid responses are written to ``bad_responses``.
    """
    tables = CatalogTables.at(spark, out)
    items = responses.read_items(spark, f"{folder}/items", whole_files)
    user_items = responses.read_user_items(spark, f"{folder}/user_items", whole_files)
    movies = responses.read_movies(spark, f"{folder}/movies", whole_files)

    for table, export in ((tables.items, items), (tables.movies, movies)):
        table.upsert_changed(
            first_per_key(export.rows, table.key, [F.desc("exported"), *table.columns])
        )
    tables.user_items.upsert_changed(
        history.get_latest_lookups(
            union_by_name([user_items.rows, tables.user_items.read()])
        )
    )
    publish(
        union_by_name(export.rejected for export in (items, user_items, movies)),
        f"{out}/bad_responses",
    )
    return tables
