"""Read plain text files as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.paths import strip_prefix
from medialytics.operators.ranking import number_presorted_rows


def read_lines(
    spark: SparkSession, input_dir: str, subdirs: Sequence[str] = ()
) -> DataFrame:
    """Read all lines under ``input_dir`` as ``file`` (relative path), ``line_no`` (1-based) and ``text``.

    Large files are read in parallel, and each task numbers its own split to avoid shuffling the lines. If
    ``subdirs`` is given, only those subdirectories are read.
    """
    root = workspace.qualify_path(spark, input_dir).rstrip("/") + "/"
    # File paths are reported as URIs, in which a plus sign is not an encoded space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(
        [f"{input_dir}/{subdir}" for subdir in subdirs] or input_dir,
        recursiveFileLookup=True,
    ).select(
        strip_prefix(path, root).alias("file"),
        F.col("value").alias("text"),
        F.col("_metadata.file_block_start").alias("split"),
    )
    return number_presorted_rows(lines, ["file"], F.col("split"), "line_no").select(
        "file", "line_no", "text"
    )
