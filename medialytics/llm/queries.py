"""Queries that apply the corpus operators, with production settings, to the tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``, ``html``), each stored as
``NAME.parquet``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medialytics.llm import (
    clustering,
    maxscore,
    mixing,
    packing,
    token_files,
    vantage_trees,
    warc,
)
from medialytics.llm.fill_in_middle import InfillSettings, fill_in_middle
from medialytics.llm.jaccard_join import near_duplicate_components
from medialytics.llm.labelled import Fold, classify
from medialytics.llm.line_dedup import remove_repeated_lines
from medialytics.llm.quality import fit_quality
from medialytics.llm.token_ledger import TokenLedger, count_tokens, build_insert_deltas
from medialytics.llm.tokens import BroadcastTokenizer
from medialytics.llm.toxicity import fit_toxicity
from medialytics.session import SMALL_BATCH_SETTINGS, set_defaults
from medialytics.workspace import materialize, make_unique_folder_uri

DECISION_THRESHOLD = 0.3
MIX_EXPONENT = 0.7
SEQUENCE_TOKENS = 4096
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
TOXICITY_HELD_OUT = Fold(folds=4, remainder=2)
QUALITY_HELD_OUT = Fold(folds=5, remainder=0)


def read_query_sql(name: str) -> str:
    """Read the reference SQL that specifies the named query's result from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table for use in Python UDFs, setting a batch size limit if the session has none."""
    set_defaults(spark, SMALL_BATCH_SETTINGS)
    return read_table(spark, data_dir, name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a stream position, weighting sources by text size and downweighting large ones."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        documents,
        mixing.compute_temperature_weights(documents, MIX_EXPONENT, F.col("n_chars")),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_texts(spark, data_dir)
    model = fit_toxicity(
        documents,
        read_table(spark, data_dir, "labels").filter(~TOXICITY_HELD_OUT.holds()),
    )
    return classify(
        documents, model.score(spark), DECISION_THRESHOLD, TOXICITY_HELD_OUT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN, holding out a fifth of the labels from training."""
    documents = read_texts(spark, data_dir)
    model = fit_quality(
        documents,
        read_table(spark, data_dir, "labels").filter(~QUALITY_HELD_OUT.holds()),
    )
    return classify(documents, model.score(spark), DECISION_THRESHOLD, QUALITY_HELD_OUT)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, relax: float = 1.5
) -> DataFrame:
    """Search all embeddings for the ten approximate nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    trees = materialize(vantage_trees.build_trees(embeddings))
    return vantage_trees.find_nearest_neighbours(
        trees, embeddings.filter(F.col("vec_id") % 100 == 0), k=10, relax=relax
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all quantized embeddings for the top five inner products with each one whose id is a multiple of 50."""
    vectors = maxscore.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    postings = materialize(maxscore.build_postings(vectors))
    return maxscore.search_top_k(
        postings, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of three or more lines from each text and report the number of lines removed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).drop("removed_spans")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using four-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_components(
        read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a sequence, each with a checksum of its token ids."""
    ids = BroadcastTokenizer(documents.sparkSession, VOCABULARY, tokenizer_dir).ids(
        "text", END_ID
    )
    return packing.split_into_pieces(
        documents.select("doc_id", ids.alias("ids"), *carried), SEQUENCE_TOKENS, carried
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    pieces = tokenize_into_pieces(read_texts(spark, data_dir), tokenizer_dir)
    return packing.pack(pieces, SEQUENCE_TOKENS).drop("ids")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's location and checksum."""
    output_dir = out or make_unique_folder_uri(spark, "tokens")
    tokenizer = BroadcastTokenizer(spark, VOCABULARY, tokenizer_dir)
    token_files.write_token_files(
        read_texts(spark, data_dir), tokenizer, END_ID, output_dir
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Idempotently commit the documents' token counts to the ledger in ``out`` and return its rollup."""
    ledger = TokenLedger(spark, out or make_unique_folder_uri(spark, "token-ledger"))
    counts = count_tokens(
        read_texts(spark, data_dir),
        [BroadcastTokenizer(spark, VOCABULARY, tokenizer_dir)],
    )
    ledger.commit(build_insert_deltas(counts), batch_id=data_dir)
    return ledger.rollup()


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's fill-in-the-middle layout, with digests of the transformed and restored text."""
    settings = InfillSettings(rate_pct=90, spm_pct=20, seed=1)
    output = F.col("text")
    return fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), settings
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(settings.sentinels.restore(output, F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each page's record type and payload digest."""
    output_dir = out or make_unique_folder_uri(spark, "archive")
    warc.write_archive(
        read_texts(spark, data_dir, "pages"), output_dir, captured_at=datetime.now(UTC)
    )
    return warc.resolve_revisits(
        warc.read_records(warc.list_archive_files(spark, output_dir), content=False)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five k-means iterations with k=40 and return each embedding's cluster, the inertia and a centroid digest."""
    vectors = clustering.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), dimensions=64, scale=256
    )
    members, clusters = clustering.cluster(vectors, k=40, rounds=5, seed=2)
    summary = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return members.join(F.broadcast(summary), "cluster").select(
        *members.columns, *summary.columns[1:]
    )
