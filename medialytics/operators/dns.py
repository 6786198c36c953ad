"""Evaluate DNS queries against IP access ranges, local rewrites and blocklists.

Each distinct client and domain is evaluated once, by an equi-join on its network prefixes or parent domains,
and the verdicts are joined back to the queries. This avoids a cross join of queries and rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.addresses import (
    ipv4_to_long,
    network_prefix,
    normalize_domain,
)
from medialytics.functions.logic import first_match, holds, pushdown_barrier
from medialytics.functions.paths import strip_prefix
from medialytics.functions.text import null_if_empty
from medialytics.functions.times import utc_date
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.operators.ranking import first_per_key, top_per_key
from medialytics.sources import rules as rule_files
from medialytics.workspace import materialize, materialize_with_metrics

BLOCKED_ANSWER = "0.0.0.0"
# 2^14 registers: a standard error of 0.8% in about 16 kB.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class DnsRules:
    """Compiled DNS rules, reusable across query batches.

    A row of ``names`` matches the domain ``name`` exactly or, if ``below`` is set, all of its
    subdomains. ``depth`` is the maximum number of labels in any ``name``.
    """

    ranges: DataFrame
    names: DataFrame
    depth: int


def compile_rules(rules: DataFrame) -> DnsRules:
    """Parse raw rule lines into the lookup tables used to evaluate queries."""
    pattern = F.col("pattern")
    is_wildcard = pattern.startswith("*.")
    rewrite_rules = rule_files.rewrites(rules).select(
        F.when(is_wildcard, strip_prefix(pattern, "*."))
        .otherwise(pattern)
        .alias("name"),
        is_wildcard.alias("below"),
        F.lit("rewritten").alias("action"),
        pattern.alias("matched_rule"),
        "answer",
    )
    subdomain_flags = F.when(
        F.col("include_subdomains"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    block_rules = rule_files.parse_blocklist_entries(rules).select(
        F.col("domain").alias("name"),
        F.explode(subdomain_flags).alias("below"),
        F.lit("blocked").alias("action"),
        F.col("domain").alias("matched_rule"),
        F.lit(BLOCKED_ANSWER).alias("answer"),
        "list_name",
        "include_subdomains",
    )
    domain_rules, metrics = materialize_with_metrics(
        rewrite_rules.unionByName(block_rules, allowMissingColumns=True),
        depth=F.max(_count_dots(F.col("name")) + 1),
    )
    return DnsRules(
        materialize(rule_files.parse_access_ranges(rules)),
        domain_rules,
        metrics["depth"] or 0,
    )


def normalize_queries(queries: DataFrame) -> DataFrame:
    """Return queries with a normalised ``domain``, without deduplicating."""
    return queries.select(
        "query_id", "ts", "client_ip", normalize_domain("qname").alias("domain")
    )


def evaluate_client_access(queries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each client's query count and whether its longest prefix match allows access."""
    clients = queries.groupBy("client_ip").agg(
        F.count_distinct("query_id").alias("queries")
    )
    evaluated = lookup_join(
        clients, _match_longest_prefix(queries, ranges), ["client_ip"]
    )
    return evaluated.select(
        "client_ip", "queries", holds("allowed").alias("allowed"), "prefix_bits"
    )


def verdicts(queries: DataFrame, rules: DnsRules) -> DataFrame:
    """Classify each distinct query as refused, invalid, rewritten, blocked or forwarded, with its rule and answer."""
    normalized = normalize_queries(queries)
    # Find the distinct clients and distinct domains in a single pass.
    fields = ["client_ip", "domain"]
    distinct_values = materialize(
        normalized.unpivot([], fields, "field", "value").distinct()
    )
    clients, domains = (
        distinct_values.filter(F.col("field") == name).select("value").toDF(name)
        for name in fields
    )
    allowed = (
        _match_longest_prefix(clients, rules.ranges)
        .filter("allowed")
        .select("client_ip", "allowed")
    )
    precedence = [F.col("action") != "rewritten", "below", F.length("name").desc()]
    best_matches = first_per_key(
        _join_matching_rules(domains, rules), ["domain"], precedence
    )
    best_matches = best_matches.select("domain", "action", "matched_rule", "answer")

    is_refused = F.col("allowed").isNull()
    verdict = first_match(
        {"refused": is_refused, "invalid": null_if_empty("domain").isNull()},
        F.coalesce("action", F.lit("forwarded")),
    )
    return lookup_join(
        lookup_join(normalized.distinct(), allowed, ["client_ip"]),
        best_matches,
        ["domain"],
    ).select(
        *normalized.columns,
        verdict.alias("verdict"),
        *(
            F.when(~is_refused, F.col(name)).alias(name)
            for name in ("matched_rule", "answer")
        ),
    )


def compute_client_stats(query_verdicts: DataFrame) -> DataFrame:
    """Compute the query count, blocked share and exact distinct domain count per client and UTC day."""
    blocked_count = F.count_if(F.col("verdict") == "blocked")
    return query_verdicts.groupBy("client_ip", utc_date("ts").alias("day")).agg(
        F.count("*").alias("queries"),
        blocked_count.alias("blocked"),
        (blocked_count / F.count("*")).alias("blocked_share"),
        F.count_distinct(null_if_empty("domain")).alias("domains"),
    )


def top_blocked_domains(query_verdicts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequently blocked domains per day, with their distinct client counts."""
    domain_counts = (
        query_verdicts.filter(F.col("verdict") == "blocked")
        .groupBy(utc_date("ts").alias("day"), "domain")
        .agg(
            F.count("*").alias("queries"),
            F.count_distinct("client_ip").alias("client_count"),
        )
    )
    top_domains = top_per_key(domain_counts, ["day"], [F.desc("queries"), "domain"], k)
    return top_domains.select("day", "place", "domain", "queries", "client_count")


def blocklist_usefulness(query_verdicts: DataFrame, rules: DnsRules) -> DataFrame:
    """Count each blocklist's entries, matched entries, blocked queries and queries that no other list blocks."""
    blocked = (
        query_verdicts.filter(F.col("verdict") == "blocked")
        .groupBy("domain")
        .agg(F.count("*").alias("queries"))
    )
    hits = materialize(
        _join_matching_rules(blocked, rules).filter(F.col("action") == "blocked")
    )
    blocked_by_list = hits.select("list_name", "domain", "queries").distinct()
    blocked_exclusively = (
        blocked_by_list.groupBy("domain", "queries")
        .agg(F.count("*").alias("lists"), F.min("list_name").alias("list_name"))
        .filter(F.col("lists") == 1)
    )
    metrics = {
        "entries": (
            rules.names.filter((F.col("action") == "blocked") & ~F.col("below")),
            F.lit(1),
        ),
        "entries_used": (
            hits.select("list_name", "name", "include_subdomains").distinct(),
            F.lit(1),
        ),
        "queries_blocked": (blocked_by_list, F.col("queries")),
        "queries_only_here": (blocked_exclusively, F.col("queries")),
    }
    metric_dfs = [
        df.select("list_name", value.alias(name))
        for name, (df, value) in metrics.items()
    ]
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics)
    return union_by_name(metric_dfs).groupBy("list_name").agg(*totals)


def build_daily_sketches(queries: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of domains and clients for each UTC day."""
    return queries.groupBy(utc_date("ts").alias("day")).agg(
        F.hll_sketch_agg(
            null_if_empty(normalize_domain("qname")), SKETCH_PRECISION
        ).alias("domains"),
        F.hll_sketch_agg(null_if_empty("client_ip"), SKETCH_PRECISION).alias("clients"),
    )


def merge_sketches(sketches: DataFrame, key: str = "day") -> DataFrame:
    """Merge sketches by ``key``. The union is idempotent, so duplicate sketches have no effect."""
    return sketches.groupBy(key).agg(
        *(F.hll_union_agg(name).alias(name) for name in ("domains", "clients"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct domain and client counts per day and across ``all`` days."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return merge_sketches(periods, "period").select(
        "period",
        F.hll_sketch_estimate("domains").alias("domain_estimate"),
        F.hll_sketch_estimate("clients").alias("client_estimate"),
    )


def _match_longest_prefix(queries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the longest prefix match for each distinct client, omitting unmatched clients."""
    prefixes = (
        queries.select("client_ip")
        .distinct()
        .withColumn("address", pushdown_barrier(ipv4_to_long(F.col("client_ip"))))
        .filter(F.col("address").isNotNull())
        .withColumn("prefix_bits", F.explode(F.sequence(F.lit(0), F.lit(32))))
        .withColumn("prefix", network_prefix(F.col("address"), F.col("prefix_bits")))
    )
    return (
        lookup_join(prefixes, ranges, ["prefix_bits", "prefix"], "inner")
        .groupBy("client_ip")
        .agg(
            F.max_by("allowed", "prefix_bits").alias("allowed"),
            F.max("prefix_bits").alias("prefix_bits"),
        )
    )


def _join_matching_rules(domains: DataFrame, rules: DnsRules) -> DataFrame:
    """Join each domain to every rule that matches it exactly or through a parent domain."""
    domain, labels = F.col("domain"), F.col("labels")
    candidates = (
        domains.filter(domain != "")
        .withColumn(
            "labels",
            F.explode(
                F.sequence(F.lit(0), F.least(_count_dots(domain), F.lit(rules.depth)))
            ),
        )
        .withColumn("below", labels > 0)
        .withColumn(
            "name",
            F.when(
                labels > 0, F.expr("substring_index(domain, '.', -labels)")
            ).otherwise(domain),
        )
    )
    return lookup_join(candidates, rules.names, ["name", "below"], "inner")


def _count_dots(name: Column) -> Column:
    return F.length(name) - F.length(F.replace(name, F.lit(".")))
