"""Queries on the conversion tracker."""

from pyspark.sql import DataFrame, SparkSession
from medialytics.jobs.conversion_reports import ConversionReports
from medialytics.operators import conversion
from medialytics.plans.inputs import conversion_attempts
from medialytics.sources.tables import read_table
from medialytics.streaming import conversion as live
from medialytics.workspace import make_unique_folder_uri


def verify_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversion attempt with its plan and first failed check, to trace why an original was kept."""
    verified = conversion.verify_attempts(conversion_attempts(spark, data_dir))
    return verified.select(
        "conversion_id",
        "attempted_at",
        "file_path",
        "plan",
        "failed_check",
        "delete_original",
    )


def conversion_quality_report(
    spark: SparkSession, data_dir: str, out: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Write all six conversion reports, and return the overall, success, HDR and daily metrics."""
    reports = ConversionReports(conversion_attempts(spark, data_dir), zone)
    reports.write(out or make_unique_folder_uri(spark, "conversion-reports"))
    return reports.figures


def release_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversion tracker rows per release group."""
    return conversion.release_group_counts(conversion_attempts(spark, data_dir))


def hdr_reliability_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per release group and HDR type, with subtotals and a grand total."""
    return conversion.hdr_reliability_by_group(conversion_attempts(spark, data_dir))


def release_group_scores(
    spark: SparkSession, data_dir: str, min_files: int = 5
) -> DataFrame:
    """Score release groups by conversion reliability, and recommend which to prefer or avoid."""
    return conversion.score_release_groups(
        conversion_attempts(spark, data_dir), min_files
    )


def recent_conversions(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most recent conversion tracker rows."""
    return conversion.recent_conversions(conversion_attempts(spark, data_dir), limit)
