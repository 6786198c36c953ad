"""Hourly counts for live dashboards: download decisions and DNS verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medialytics.functions.times import HOUR, floor_time
from medialytics.operators import dns
from medialytics.operators.logs import decision_lines, decision_rates
from medialytics.sources.store import UpsertTable
from medialytics.streaming.late_rows import DeliveryStream
from medialytics.streaming.runner import DEFAULT_SETTINGS, StreamSettings


def decision_rates_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of triggered and rejected download counts per UTC hour."""
    schema = (
        "hour_start timestamp, triggered bigint, rejected bigint, trigger_share double"
    )
    return UpsertTable(spark, f"{out}/decision_rates", schema, ["hour_start"])


def start_decision_rates(
    logs: DataFrame, out: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a query that updates the hourly decision counts from a stream of service log lines."""

    def aggregate_hourly(lines_df: DataFrame) -> DataFrame:
        return decision_rates(lines_df, F.col("window")).withColumn(
            "hour_start", F.col("window.start")
        )

    stream = DeliveryStream(decision_lines(logs), "line_id", "logged_at", out, settings)
    return stream.start_windows(
        [], aggregate_hourly, decision_rates_table(logs.sparkSession, out), HOUR
    )


def verdict_rates_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of DNS query counts per UTC hour and verdict."""
    schema = "hour_start timestamp, verdict string, queries bigint"
    return UpsertTable(spark, f"{out}/verdict_rates", schema, ["hour_start", "verdict"])


def start_verdict_rates(
    queries: DataFrame,
    out: str,
    rules: dns.DnsRules,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Classify each new DNS query and increment the hourly count for its verdict."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = verdict_rates_table(batch_df.sparkSession, out)
        # Counts are additive, so skip batches that are already committed to avoid double counting.
        label = f"batch-{batch_id}"
        if table.revisions.holds(label):
            return
        verdicts_df = dns.verdicts(batch_df, rules).withColumn(
            "hour_start", floor_time("ts", HOUR)
        )
        counts_df = (
            verdicts_df.groupBy(*table.key)
            .count()
            .join(table.read(), list(table.key), "left")
        )
        table.upsert(
            counts_df.withColumn(
                "queries", F.col("count") + F.coalesce("queries", F.lit(0))
            ),
            label=label,
        )

    return DeliveryStream(
        queries.drop("qtype"), "query_id", "ts", out, settings
    ).start_once(merge_batch)
