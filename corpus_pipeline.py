"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve
the input columns, regardless of their names. Empty input produces empty output, and texts are processed in
full, without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.llm import mixing, packing, queries
from medialytics.llm.identity import unpack_row_columns
from medialytics.llm.jaccard_join import drop_near_duplicates
from medialytics.llm.line_dedup import remove_repeated_lines
from medialytics.llm.toxicity import fit_toxicity
from medialytics.session import SMALL_BATCH_SETTINGS, set_defaults
from medialytics.workspace import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated as empty.
    If there are no labels, all documents are kept.
    """
    set_defaults(spark, SMALL_BATCH_SETTINGS)
    model = fit_toxicity(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(spark) < queries.DECISION_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents emptied by deduplication are dropped; those that were already null or empty are kept. Duplicate rows
    are treated as one document and get the same edits. Rows with a null id are ordered last.
    """
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("removed_lines") == 0
    length = F.length("text").cast("long")
    overrides = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return deduped.filter(is_unchanged | (length > 0)).select(
        unpack_row_columns(docs, **overrides)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8. Duplicate rows
    are kept once. Null and empty texts never match, and null ids sort last.
    """
    set_defaults(spark, SMALL_BATCH_SETTINGS)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort rows to interleave the sources, using temperature-scaled weights based on each source's text size.

    When a source is exhausted the others continue, so no rows are dropped. The stored row order is the result.
    Null is treated as its own source. Rows with the same id and source share a position, regardless of text.
    """
    mix = mixing.mix_sources(
        docs,
        mixing.compute_temperature_weights(
            docs, queries.MIX_EXPONENT, F.octet_length("text")
        ),
    )
    return mixing.sort_by_mix_order(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning chunks of token ids with their sequence and offset.

    Each sequence contains a single source, and sources are interleaved in stored row order. After the mixing stage,
    token counts in any prefix of the sequences are therefore within one block of the target weights, until a source
    is exhausted.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    """
    set_defaults(spark, SMALL_BATCH_SETTINGS)
    chunks = queries.tokenize_into_pieces(docs, carried=["source"])
    return packing.pack(
        chunks, queries.SEQUENCE_TOKENS, stream=mixing.get_stream_positions(docs)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next is written."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(queries.read_table(spark, sf_dir, "documents"), steps)
