"""Queries on the DNS log, the access log and their rule files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from medialytics.jobs import network as jobs
from medialytics.operators import dns, routing
from medialytics.sources import rules as rule_files
from medialytics.sources.tables import read_table, read_tables
from medialytics.streaming import monitoring
from medialytics.workspace import make_unique_folder_uri


def compile_blocklists(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Normalise hosts-style, adblock-style and plain blocklists into one table of blocked domains."""
    return jobs.load_blocklists(
        read_table(spark, data_dir, "network_rules"),
        out or make_unique_folder_uri(spark, "blocklists"),
    )


def filter_dns_queries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Evaluate each logged DNS query against the access ranges, rewrites and blocklists, and return its verdict."""
    return jobs.filter_queries(
        *_read_queries_and_rules(spark, data_dir),
        out or make_unique_folder_uri(spark, "verdicts")
    )


def dns_client_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the resolver's IP access ranges allow or deny each client."""
    queries, rules = _read_queries_and_rules(spark, data_dir)
    return dns.evaluate_client_access(queries, rule_files.parse_access_ranges(rules))


def dns_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the query count, block rate and distinct domain count per client and day."""
    queries, rules = _read_queries_and_rules(spark, data_dir)
    return dns.compute_client_stats(dns.verdicts(queries, dns.compile_rules(rules)))


def top_blocked_domains(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequently blocked domains per day."""
    queries, rules = _read_queries_and_rules(spark, data_dir)
    return dns.top_blocked_domains(
        dns.verdicts(queries, dns.compile_rules(rules)), limit
    )


def blocklist_usefulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic each blocklist blocks, and how much of that no other list covers."""
    queries, rules = _read_queries_and_rules(spark, data_dir)
    compiled_rules = dns.compile_rules(rules)
    return dns.blocklist_usefulness(
        dns.verdicts(queries, compiled_rules), compiled_rules
    )


def dns_distinct_estimates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct domain and client counts per day, and overall from the stored daily sketches."""
    return jobs.update_daily_sketches(
        read_table(spark, data_dir, "dns_queries"),
        out or make_unique_folder_uri(spark, "dns-summaries"),
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged web request to its backend service by host, and flag requests with no matching route."""
    log_lines, rules = read_tables(spark, data_dir, "service_logs", "network_rules")
    return routing.route_requests(log_lines, rule_files.routes(rules))


def _read_queries_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "dns_queries", "network_rules")
