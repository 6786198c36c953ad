"""Parse DNS resolver and reverse proxy rule files: blocklists, address ranges, rewrites and routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.addresses import (
    ipv4_to_long,
    network_prefix,
    strip_trailing_dot,
)
from medialytics.functions.logic import any_of, holds, pushdown_barrier
from medialytics.operators.ranking import first_per_key
from medialytics.sources.text_files import read_lines

BLOCKLIST_FOLDER = "block/"
RANGES_FILE = "ranges.conf"
REWRITES_FILE = "rewrites.conf"
ROUTES_FILE = "routes.conf"

# Addresses that a hosts file maps blocked domains to.
SINKHOLE_ADDRESSES = ("0.0.0.0", "127.0.0.1")


def read_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under ``folder``, including blocklists in ``block/``, into the ``network_rules`` schema."""
    return read_lines(spark, folder).select(
        F.col("file").alias("rule_file"),
        F.col("line_no").cast("int"),
        F.col("text").alias("rule_text"),
    )


def parse_blocklist_entries(rules: DataFrame) -> DataFrame:
    """Parse each blocklist's domains from Adblock (``||NAME^``), hosts file or plain domain syntax."""
    lines = _tokenize(rules.filter(_is_blocklist()))
    candidates = lines.select(
        F.explode(_extract_blocklist_names()).alias("name"),
        _is_adblock_rule().alias("include_subdomains"),
        F.col("rule_file").alias("list_name"),
        "line_no",
    )
    return (
        candidates.filter(_is_domain(F.col("name")))
        .groupBy(
            strip_trailing_dot(F.col("name")).alias("domain"),
            "include_subdomains",
            "list_name",
        )
        .agg(F.min("line_no").alias("line_no"))
    )


def parse_access_ranges(rules: DataFrame) -> DataFrame:
    """Return ``prefix_bits``, ``prefix`` and ``allowed`` for each CIDR range. ``refuse`` overrides ``allow``."""
    ranges = _tokenize(rules.filter(F.col("rule_file") == RANGES_FILE)).filter(
        _is_range()
    )
    prefix_bits, address = _parse_cidr()
    group_keys = (
        prefix_bits.alias("prefix_bits"),
        network_prefix(address, prefix_bits).alias("prefix"),
    )
    return ranges.groupBy(*group_keys).agg(
        F.bool_and(_get_token(1) == "allow").alias("allowed")
    )


def rewrites(rules: DataFrame) -> DataFrame:
    """Return the first ``answer`` defined for each lower-cased ``pattern``."""
    lines = _tokenize(rules.filter(F.col("rule_file") == REWRITES_FILE)).filter(
        _is_rewrite()
    )
    parsed = lines.select(
        F.lower(_get_token(0)).alias("pattern"),
        _get_token(1).alias("answer"),
        "line_no",
    )
    return first_per_key(parsed, ["pattern"], ["line_no"]).drop("line_no")


def routes(rules: DataFrame) -> DataFrame:
    """Return the first ``service`` and ``port`` defined for each lower-cased ``host``."""
    lines = _tokenize(rules.filter(F.col("rule_file") == ROUTES_FILE)).filter(
        _is_route()
    )
    parsed = lines.select(
        F.lower(_get_token(0)).alias("host"),
        _get_token(1).alias("service"),
        _get_token(2).try_cast("int").alias("port"),
        "line_no",
    )
    return first_per_key(parsed, ["host"], ["line_no"]).drop("line_no")


def find_invalid_lines(rules: DataFrame) -> DataFrame:
    """Return the lines that are not blank, comments or valid rules for their file type."""
    rule_file = F.col("rule_file")
    is_valid = any_of(
        [
            _is_blocklist()
            & (
                _get_token(0).startswith("!")
                | F.exists(_extract_blocklist_names(), _is_domain)
            ),
            (rule_file == RANGES_FILE) & _is_range(),
            (rule_file == REWRITES_FILE) & _is_rewrite(),
            (rule_file == ROUTES_FILE) & _is_route(),
        ]
    )
    return (
        _tokenize(rules)
        .filter((F.size("tokens") > 0) & ~holds(is_valid))
        .drop("tokens")
    )


def _tokenize(rules: DataFrame) -> DataFrame:
    """Add a ``tokens`` column with each line's tokens, excluding any ``#`` comment.

    In a blocklist the ``#`` must start a token, since ``NAME##SELECTOR`` is an element hiding rule and blocks nothing.
    """
    blocklist_text = F.regexp_replace(F.lower("rule_text"), r"(?s)(\A|\s)#.*", "")
    stripped_text = F.when(_is_blocklist(), blocklist_text).otherwise(
        F.substring_index("rule_text", "#", 1)
    )
    return rules.withColumn(
        "tokens",
        pushdown_barrier(F.regexp_extract_all(stripped_text, F.lit(r"[^ \t\r]+"), 0)),
    )


def _get_token(index: int) -> Column:
    return F.get("tokens", index)


def _is_blocklist() -> Column:
    return F.col("rule_file").startswith(BLOCKLIST_FOLDER)


def _is_adblock_rule() -> Column:
    return (
        (F.size("tokens") == 1)
        & _get_token(0).startswith("||")
        & _get_token(0).endswith("^")
    )


def _extract_blocklist_names() -> Column:
    first_token = _get_token(0)
    token_count = F.size("tokens")
    return (
        F.when(
            _is_adblock_rule(),
            F.array(F.substr(first_token, F.lit(3), F.length(first_token) - 3)),
        )
        .when(token_count == 1, F.col("tokens"))
        .when(first_token.isin(*SINKHOLE_ADDRESSES), F.slice("tokens", 2, token_count))
    )


def _is_domain(name: Column) -> Column:
    """Check that ``name`` has two or more labels, a last label that is not all digits, and at most one trailing dot."""
    return name.rlike(r"\A(?:[a-z0-9_-]++\.(?!\z))++(?!\d++\.?\z)[a-z0-9_-]++\.?\z")


def _parse_cidr() -> tuple[Column, Column]:
    prefix_bits = F.regexp_extract(_get_token(0), r"\A[^/]+/(\d+)\z", 1).try_cast("int")
    return prefix_bits, ipv4_to_long(F.substring_index(_get_token(0), "/", 1))


def _is_range() -> Column:
    prefix_bits, address = _parse_cidr()
    return (
        (F.size("tokens") == 2)
        & _get_token(1).isin("allow", "refuse")
        & (prefix_bits <= 32)
        & address.isNotNull()
    )


def _is_rewrite() -> Column:
    return F.size("tokens") == 2


def _is_route() -> Column:
    return (
        (F.size("tokens") == 3)
        & _get_token(2).rlike(r"\A\d+\z")
        & _get_token(2).try_cast("int").isNotNull()
    )
