"""Maintain the compiled blocklists, DNS verdicts and daily DNS sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.operators import dns
from medialytics.sources import rules as rule_files
from medialytics.sources.store import AppendTable, UpsertTable, publish
from medialytics.workspace import cached, materialize

BLOCKLIST_SCHEMA = (
    "domain string, include_subdomains boolean, list_name string, line_no int"
)
VERDICT_SCHEMA = """
    query_id bigint, ts timestamp, client_ip string, domain string, verdict string,
    matched_rule string, answer string"""


def blocklist_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of entries from all loaded blocklists."""
    return UpsertTable(
        spark,
        f"{out}/blocklist",
        BLOCKLIST_SCHEMA,
        ["domain", "include_subdomains", "list_name"],
    )


def load_blocklists(rules: DataFrame, out: str) -> DataFrame:
    """Overwrite the blocklists present in ``rules``, leave the others unchanged, and publish ``unusable_rules``.

    ``rules`` may come from ``read_rule_files``.
    """
    table = blocklist_table(rules.sparkSession, out)
    lines = rules.filter(F.col("rule_file").startswith(rule_files.BLOCKLIST_FOLDER))
    table.replace(
        rule_files.parse_blocklist_entries(lines),
        within=lines.select(F.col("rule_file").alias("list_name")),
    )
    publish(rule_files.find_invalid_lines(lines), f"{out}/unusable_rules")
    return table.read()


def verdicts_table(spark: SparkSession, out: str) -> AppendTable:
    """Return the query verdicts table, partitioned by UTC day. Verdicts reflect the rules active at first ingestion."""
    return AppendTable(
        spark, f"{out}/dns_verdicts", VERDICT_SCHEMA, ["query_id"], day_of="ts"
    )


def filter_queries(queries: DataFrame, rules: DataFrame, out: str) -> DataFrame:
    """Publish ``unusable_rules``, append a verdict for each new query, and return all stored verdicts."""
    table = verdicts_table(queries.sparkSession, out)
    publish(rule_files.find_invalid_lines(rules), f"{out}/unusable_rules")
    with cached(dns.verdicts(queries, dns.compile_rules(rules))) as verdicts:
        table.append_new(verdicts)
    return table.read()


def sketches_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of daily distinct-count sketches for domains and clients."""
    return UpsertTable(
        spark,
        f"{out}/dns_sketches",
        "day date, domains binary, clients binary",
        ["day"],
    )


def update_daily_sketches(queries: DataFrame, out: str) -> DataFrame:
    """Merge ``queries`` into the daily sketches and return distinct-count estimates from all stored days."""
    table = sketches_table(queries.sparkSession, out)
    sketches = dns.build_daily_sketches(queries)
    if table.exists():
        new_sketches = materialize(sketches)
        sketches = dns.merge_sketches(
            new_sketches.unionByName(
                table.read().join(new_sketches, "day", "left_semi")
            )
        )
    table.upsert(sketches)
    return dns.estimate_distinct_counts(table.read())
