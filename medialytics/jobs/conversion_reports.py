"""Six plain-text reports on the conversion tracker, used by the conversion analytics command."""

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.functions.numbers import readable_size
from medialytics.operators import conversion
from medialytics.operators.joins import union_by_name
from medialytics.sources.store import RevisionLog
from medialytics.sources.text_files import read_lines
from medialytics.workspace import materialize

HEADINGS = {
    "summary": "All conversions",
    "success-summary": "Successful conversions",
    "recommended": "Release groups to prefer or avoid",
    "hdr": "Conversions by HDR type",
    "quality-scores": "Release groups by quality score",
    "recent": "Conversions by day, newest first",
}


class ConversionReports:
    """Reports on a set of conversion attempts. Each aggregate is computed lazily and cached."""

    def __init__(self, attempts: DataFrame, zone: str = "UTC"):
        self._attempts = attempts
        self._zone = zone

    @cached_property
    def figures(self) -> DataFrame:
        """Metrics for the summary, success, HDR and activity reports."""
        return materialize(conversion.build_quality_report(self._attempts, self._zone))

    @cached_property
    def scores(self) -> DataFrame:
        """Scores for the two release group reports."""
        return materialize(conversion.score_release_groups(self._attempts))

    def write(self, out: str, names: Sequence[str] = tuple(HEADINGS)) -> None:
        """Write the named reports as text under ``out``, partitioned as ``report=NAME``."""
        spark = self._attempts.sparkSession
        headings = F.map_from_arrays(
            F.lit(list(names)), F.lit([HEADINGS[name] for name in names])
        )
        header_lines = spark.range(1, numPartitions=1).select(
            F.explode(headings).alias("report", "line")
        )
        lines = union_by_name(
            [
                header_lines,
                *(
                    self._lines(name).withColumn("report", F.lit(name))
                    for name in names
                ),
            ]
        )
        ordered = lines.orderBy("report", F.asc_nulls_first("position"), "line").select(
            "report", "line"
        )
        with RevisionLog(spark, f"{out}/reports").new() as revision_path:
            ordered.write.partitionBy("report").text(revision_path)

    def _lines(self, name: str) -> DataFrame:
        """Return a report's lines with a ``position`` sort key."""
        if name in ("recommended", "quality-scores"):
            recommendations = self.scores.filter(
                F.col("advice").isin("prefer", "avoid")
            )
            report_df = recommendations if name == "recommended" else self.scores
            position = F.coalesce("score_rank", F.lit(float("inf")))
            return report_df.select(
                position.alias("position"), _format_group_line().alias("line")
            )
        section = {"success-summary": "success", "recent": "activity"}.get(name, name)
        position = (
            -F.unix_date(F.col("label").try_cast("date"))
            if name == "recent"
            else -F.col("files")
        )
        return self.figures.filter(F.col("section") == section).select(
            F.coalesce(position, F.lit(float("inf"))).alias("position"),
            _format_metrics_line().alias("line"),
        )


def read_report(spark: SparkSession, out: str, name: str) -> Iterator[str]:
    """Return a report's lines from the latest revision, in order."""
    revision_path = RevisionLog(spark, f"{out}/reports").latest()
    lines = read_lines(spark, f"{revision_path}/report={name}")
    return (line.text for line in lines.orderBy("file", "line_no").toLocalIterator())


def _format_if_not_null(template: str, value: Column | str) -> Column:
    return F.when(F.isnotnull(value), F.format_string(template, value))


def _format_metrics_line() -> Column:
    return F.concat_ws(
        "",
        F.format_string(
            "%-14s %d files, %d succeeded",
            F.coalesce("label", F.lit("unknown")),
            "files",
            "succeeded",
        ),
        _format_if_not_null(" (%.2f%%)", "success_pct"),
        _format_if_not_null(", %d failed", "failed"),
        _format_if_not_null(" (%.2f%%)", "failure_pct"),
        _format_if_not_null("; %s in all", readable_size(F.col("total_bytes"))),
        _format_if_not_null("; mean size %.2f GB", "mean_gb"),
        _format_if_not_null("; mean length %.0f min", "mean_minutes"),
    )


def _format_group_line() -> Column:
    rank = F.coalesce(F.col("score_rank").cast("string"), F.lit("-"))
    template = "%4s %-24s %-8s score %5.1f, %d of %d succeeded"
    return F.format_string(
        template, rank, "release_group", "advice", "score", "succeeded", "files"
    )
