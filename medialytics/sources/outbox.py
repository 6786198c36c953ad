"""Outbox of search commands, written as JSON Lines for a sender to forward to the movie manager."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.operators.joins import union_by_name
from medialytics.sources.store import UpsertTable, create_append_writer
from medialytics.sources.tables import create_empty_df

COMMAND_NAME = "MoviesSearch"
REQUEST_SCHEMA = """
    movie_id bigint, event_id bigint, requested_at timestamp, user_id string, reason string, cause string,
    attempt bigint"""
COMMAND_SCHEMA = f"id string, name string, movieIds array<bigint>, requests array<struct<{REQUEST_SCHEMA}>>"

_REQUEST_KEY = ["movie_id", "attempt"]
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Outbox:
    """A folder of commands in which each ``(movie_id, attempt)`` appears once.

    A Parquet table next to the folder indexes those keys, so issuing a command does not parse the existing ones.
    """

    spark: SparkSession
    path: str
    movies_per_command: int = 100

    def commands(self) -> DataFrame:
        """Read all commands written so far."""
        if not workspace.exists(self.spark, self.path):
            return create_empty_df(self.spark, COMMAND_SCHEMA)
        return (
            self.spark.read.schema(COMMAND_SCHEMA)
            .options(**_JSON_OPTIONS)
            .json(self.path, mode="FAILFAST")
        )

    def requests(self) -> DataFrame:
        """Return one row per movie request, with the decision that triggered it and the command that contains it."""
        command_columns = (
            F.col("name").alias("command_name"),
            F.col("id").alias("command_id"),
        )
        return self.commands().select(F.inline("requests"), *command_columns)

    def issued(self) -> DataFrame:
        """Return each request's ``movie_id``, ``attempt`` and ``event_id``, rebuilding the index if a crash left it stale."""
        if (
            workspace.exists(self.spark, self.path)
            and not self._index.revisions.settled()
        ):
            self._index.replace(self.requests())
        return self._index.read_all_versions()

    def issue(self, pending: DataFrame) -> None:
        """Write commands for the pending requests that are not in the outbox yet.

        A missing ``attempt`` defaults to 1. Requests are batched into commands by movie id range, which
        bounds the size of each command.
        """
        empty_df = create_empty_df(self.spark, REQUEST_SCHEMA)
        requests = (
            union_by_name([empty_df, pending])
            .select(*empty_df.columns)
            .fillna({"cause": "first", "attempt": 1})
        )
        new_requests, metrics = workspace.materialize_with_metrics(
            requests.join(self.issued(), _REQUEST_KEY, "left_anti"),
            requests=F.count("*"),
        )
        if not metrics["requests"]:
            return
        id_bucket = F.col("movie_id") - F.pmod(
            "movie_id", F.lit(self.movies_per_command)
        )
        batches = new_requests.groupBy(id_bucket).agg(
            F.sort_array(F.collect_list(F.struct(*empty_df.columns))).alias("requests")
        )
        first_request = F.get("requests", 0)
        commands = batches.select(
            F.concat_ws(
                "-",
                F.lit("search"),
                first_request["movie_id"],
                F.nullif(first_request["attempt"], F.lit(1)),
            ).alias("id"),
            F.lit(COMMAND_NAME).alias("name"),
            F.col("requests.movie_id").alias("movieIds"),
            "requests",
        )
        self._index.revisions.announce()
        create_append_writer(commands).options(**_JSON_OPTIONS).json(self.path)
        self._index.upsert(new_requests)

    @property
    def _index(self) -> UpsertTable:
        schema = "movie_id bigint, attempt bigint, event_id bigint"
        return UpsertTable(self.spark, f"{self.path}_index", schema, _REQUEST_KEY)
