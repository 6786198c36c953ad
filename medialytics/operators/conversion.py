"""Video conversion planning and validation for imported files, and reliability metrics per release group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds
from medialytics.functions.numbers import (
    GIGABYTE,
    percent,
    percent_margin,
    wilson_lower_bound,
)
from medialytics.functions.text import has_extension
from medialytics.functions.times import local_date
from medialytics.operators.joins import lookup_join
from medialytics.operators.ranking import number_rows, top
from medialytics.workspace import materialize

# Codecs that can be remuxed into an MP4 container without re-encoding.
REMUX_CODECS = ("hevc", "h264", "h265")
# Valid output size range, as a percentage of the input size.
SIZE_RANGE_PCT = (90, 105)


def conversion_plan() -> Column:
    """Classify a file as skip, remux or unsupported based on its ``container`` and ``codec``."""
    container, codec = (
        F.translate(F.lower(name), " .", "") for name in ("container", "codec")
    )
    return first_match(
        {
            "skip_mp4": container == "mp4",
            "skip_av1": codec == "av1",
            "remux": (container == "mkv") & codec.isin(*REMUX_CODECS),
        },
        "unsupported",
    )


def failed_check(size_range_pct: tuple[int, int] = SIZE_RANGE_PCT) -> Column:
    """Return the name of the first failed safety check, or null if all pass. A null result counts as a failure."""
    input_bytes = F.col("input_bytes")
    output_bytes = F.col("output_bytes")
    lower_margin, upper_margin = (
        percent_margin(output_bytes, input_bytes, pct) for pct in size_range_pct
    )
    checks = {
        "conversion": F.col("success"),
        "output": F.col("output_exists"),
        "integrity": F.col("integrity_ok"),
        "size": (input_bytes > 0) & (lower_margin >= 0) & (upper_margin <= 0),
    }
    return first_match({name: ~holds(check) for name, check in checks.items()})


def verify_attempts(attempts: DataFrame) -> DataFrame:
    """Add each attempt's plan, first failed check and whether the original is safe to delete."""
    is_remux = F.col("plan") == "remux"
    return (
        attempts.withColumn("plan", conversion_plan())
        .withColumn("failed_check", F.when(is_remux, failed_check()))
        .withColumn("delete_original", is_remux & F.col("failed_check").isNull())
    )


def get_latest_outcomes(attempts: DataFrame) -> DataFrame:
    """Return one row per file with the outcome of its latest attempt and its attempt count."""
    outcome_cols = ("plan", "failed_check", "delete_original")
    files = (
        verify_attempts(attempts)
        .groupBy("file_path")
        .agg(
            F.max(F.struct("attempted_at", "conversion_id", *outcome_cols)).alias(
                "latest"
            ),
            F.count("*").alias("attempts"),
        )
    )
    return files.select(
        "file_path",
        "latest.conversion_id",
        "attempts",
        *(f"latest.{name}" for name in outcome_cols),
    )


def scan_library(listing: DataFrame, outcomes: DataFrame, root: str) -> DataFrame:
    """Classify each MKV file under ``root`` as unseen, skipped, leftover (already converted) or retry."""
    path = F.col("file_path")
    files = listing.filter((F.col("kind") == "file") & path.startswith(root))
    originals = (
        files.filter(has_extension(path, ("mkv",)))
        .select("file_path", "size_bytes")
        .distinct()
    )
    outputs = (
        files.filter(path.endswith(".mp4")).select(path.alias("output_path")).distinct()
    )
    expected_output = F.concat(F.left(path, F.length(path) - 4), F.lit(".mp4"))
    has_mp4 = F.col("output_path").isNotNull()
    status = first_match(
        {
            "unseen": F.col("plan").isNull(),
            "skipped": F.col("plan") != "remux",
            "leftover": F.col("delete_original") & has_mp4,
        },
        "retry",
    )
    return (
        originals.join(outcomes, "file_path", "left")
        .join(outputs, expected_output == F.col("output_path"), "left")
        .select(
            "file_path",
            "size_bytes",
            has_mp4.alias("has_mp4"),
            status.alias("status"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
        )
    )


def build_quality_report(attempts: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Aggregate outcomes, size and duration in one scan: overall, for successes, per HDR type and per day."""
    success, files = F.col("success"), F.col("files")
    partial_aggs = (
        _filter_conversions(attempts)
        .groupBy(
            "success", "hdr_type", local_date("attempted_at", timezone).alias("day")
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("input_bytes").alias("bytes"),
            F.count("input_bytes").alias("sized"),
            F.sum("duration_s").alias("seconds"),
            F.count("duration_s").alias("timed"),
        )
    )
    labels = {
        "summary": F.lit("all"),
        "success": F.lit("all"),
        "hdr": F.col("hdr_type"),
        "activity": F.col("day").cast("string"),
    }
    sections = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    labelled = partial_aggs.select("*", F.explode(sections).alias("section", "label"))
    # Placeholder rows keep the two overall sections in the report when there are no conversions.
    placeholders = attempts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(["summary", "success"])).alias("section"),
        F.lit("all").alias("label"),
    )
    total, succeeded, failed = (
        F.coalesce(F.sum(count), F.lit(0))
        for count in (files, F.when(success, files), F.when(~success, files))
    )
    return (
        labelled.filter((F.col("section") != "success") | success)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("section", "label")
        .agg(
            total.alias("files"),
            succeeded.alias("succeeded"),
            failed.alias("failed"),
            percent(succeeded, total).alias("success_pct"),
            percent(failed, total).alias("failure_pct"),
            F.sum("bytes").alias("total_bytes"),
            (F.try_divide(F.sum("bytes"), F.sum("sized")) / GIGABYTE).alias("mean_gb"),
            (F.try_divide(F.sum("seconds"), F.sum("timed")) / 60).alias("mean_minutes"),
        )
    )


def release_group_counts(attempts: DataFrame) -> DataFrame:
    """Count attempts per release group, regardless of outcome."""
    return attempts.groupBy("release_group").agg(F.count("*").alias("total"))


def hdr_reliability_by_group(attempts: DataFrame) -> DataFrame:
    """Compute the success rate per release group and HDR type, with group subtotals and a grand total."""
    level = F.get(
        F.lit(["detail", "group", None, "total"]), F.grouping_id().cast("int")
    )
    return (
        _count_successes(attempts, ["release_group", "hdr_type"])
        .rollup("release_group", "hdr_type")
        .agg(
            level.alias("level"),
            F.sum("files").alias("files"),
            F.sum("succeeded").alias("succeeded"),
        )
        .select("level", "release_group", "hdr_type", "files", "succeeded")
        .withColumn("success_pct", percent(F.col("succeeded"), F.col("files")))
    )


def score_release_groups(
    attempts: DataFrame, min_files: int = 5, prefer_pct: int = 90, avoid_pct: int = 80
) -> DataFrame:
    """Compute a score, recommendation and rank for each named release group.

    The score is the Wilson lower bound of the success rate, so a large, mostly successful sample outranks a
    small perfect one. Groups with fewer than ``min_files`` conversions are left unrated and unranked.
    """
    files = F.col("files")
    succeeded = F.col("succeeded")
    advice = first_match(
        {
            "unrated": files < min_files,
            "prefer": percent_margin(succeeded, files, prefer_pct) >= 0,
            "avoid": percent_margin(succeeded, files, avoid_pct) <= 0,
        },
        "neutral",
    )
    counts = _count_successes(
        attempts.filter(F.col("release_group") != ""), ["release_group"]
    )
    groups = materialize(
        counts.withColumns(
            {"score": 100 * wilson_lower_bound(succeeded, files), "advice": advice}
        )
    )
    is_rated = files >= min_files
    ranks = number_rows(
        groups.filter(is_rated).select("score").distinct(),
        [],
        [F.desc("score")],
        "score_rank",
    )
    return lookup_join(groups, ranks, ["score"]).withColumn(
        "score_rank", F.when(is_rated, F.col("score_rank").cast("int"))
    )


def recent_conversions(attempts: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recent conversion attempts."""
    output_cols = ["attempted_at", "file_path", "release_group", "hdr_type", "success"]
    latest = top(
        attempts.select("conversion_id", *output_cols),
        [F.desc("attempted_at"), F.desc("conversion_id")],
        n,
    )
    return latest.select("conversion_id", "place", *output_cols)


def _filter_conversions(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("success").isNotNull())


def _count_successes(attempts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    agg_exprs = (F.count("*").alias("files"), F.count_if("success").alias("succeeded"))
    return _filter_conversions(attempts).groupBy(*group_cols).agg(*agg_exprs)
