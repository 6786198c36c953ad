"""Shared text classifier utilities: a held-out fold, a bounded training sample and a common output schema."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medialytics.llm.arrays import sanitize_text
from medialytics.workspace import materialize, get_task_count


class Fold(NamedTuple):
    """A hash-based fold: documents where the CRC-32 of the id string, modulo ``folds``, equals ``remainder``."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return whether each document belongs to this fold. Documents with a null id belong to no fold."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder)


def sample_training_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_docs: int,
    max_bytes: int,
) -> DataFrame:
    """Sample the full ``text`` and ``label`` of up to ``max_docs`` documents, totalling at most ``max_bytes`` of text.

    Documents are sampled by a hash of their id, so the sample does not depend on partitioning. Labels other
    than 0 and 1 are ignored, and 1 takes precedence if a document has both. Identical texts are deduplicated
    so that duplicates cannot dominate the sample.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    texts = documents.select("doc_id", sanitize_text("text").alias("text")).withColumn(
        "content", F.xxhash64("text")
    )
    deduplicated = (
        texts.select("doc_id", "content", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
        )
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("label").alias("label"),
            F.max("bytes").alias("bytes"),
        )
    )
    sort_keys = [F.xxhash64("doc_id"), "content"]
    selected = (
        deduplicated.orderBy(*sort_keys)
        .limit(max_docs)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("bytes") <= max_bytes)
    )
    sample = texts.join(F.broadcast(selected), ["doc_id", "content"]).select(
        "content", "text", "label"
    )
    return materialize(
        sample.distinct().repartition(get_task_count(documents.sparkSession))
    )


def collect_examples(sample: DataFrame, values: Column) -> tuple[pa.Array, np.ndarray]:
    """Collect the bounded sample's ``values`` and labels to the driver, sorted by text hash for determinism."""
    examples = (
        sample.select("content", "label", values.alias("values"))
        .toArrow()
        .sort_by("content")
    )
    return examples["values"].combine_chunks(), examples["label"].to_numpy()


def classify(
    documents: DataFrame, score: Column, threshold: float, held_out: Fold
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Duplicate rows and rows with a null id are scored like any other. Other columns are ignored, and empty input
    produces empty output.
    """
    scored = documents.select(
        "doc_id", held_out.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
