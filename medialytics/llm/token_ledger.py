"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a corpus change is a set of signed rows: an insert adds its counts, a delete subtracts
them, and an update does both. The cost of a batch is proportional to the documents it changes, and the corpus
is never recounted.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.llm.tokens import BroadcastTokenizer
from medialytics.operators.joins import union_by_name
from medialytics.sources.tables import create_empty_df
from medialytics.workspace import list_folder, touch

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)


def count_tokens(
    documents: DataFrame, tokenizers: Sequence[BroadcastTokenizer]
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``n_tokens`` for each row and tokenizer.

    Null or empty text counts as a document with zero tokens. Rows are not deduplicated, and other columns are
    ignored. Empty input produces an empty result, which is still a valid batch.
    """
    return union_by_name(
        documents.select(
            "doc_id",
            "source",
            "lang",
            F.lit(tokenizer.version).alias("tokenizer"),
            tokenizer.count("text").alias("n_tokens"),
        )
        for tokenizer in tokenizers
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add the counts of inserted documents."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", F.lit(1).alias("sign"))


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract the previously added counts of deleted documents."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", F.lit(-1).alias("sign"))


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``. A document's source or language may also change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenLedger:
    """Token totals stored in ``folder``. Concurrent writers are not supported.

    Each batch writes the new totals to a separate directory, then creates an empty marker file in ``commits``
    whose name identifies the batch. The totals only become visible once the marker exists, so an interrupted
    batch has no effect and a replayed batch is detected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def commit(self, changes: DataFrame, batch_id: int | str) -> bool:
        """Apply ``changes`` unless this batch is already committed, and return whether they were applied.

        The signature is compatible with ``foreachBatch``. A null source or language is a valid grouping key, and
        a null count is treated as zero. Batches may arrive out of order: a delete that arrives before its insert
        shows as a negative total.
        """
        commits = self._commits()
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        if any(name.split("-")[1] == batch_hash for name in commits):
            return False
        token_delta = F.col("sign") * F.coalesce("n_tokens", F.lit(0))
        deltas = changes.select(
            *GROUP_COLUMNS,
            F.col("sign").alias("documents"),
            token_delta.alias("tokens"),
        )
        totals = (
            union_by_name([self._totals_after(commits), deltas])
            .groupBy(*GROUP_COLUMNS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter((F.col("documents") != 0) | (F.col("tokens") != 0))
        )
        commit_name = f"{len(commits):010}-{batch_hash}-{uuid.uuid4().hex}"
        totals.write.parquet(f"{self._folder}/totals/{commit_name}")
        touch(self._spark, f"{self._folder}/commits/{commit_name}")
        return True

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` by source, language and tokenizer, omitting groups that net to zero."""
        return self._totals_after(self._commits())

    def rollup(self) -> DataFrame:
        """Return totals and subtotals per tokenizer version; ``level`` identifies each row's grouping set."""
        levels = F.array(*map(F.lit, ("source_and_lang", "source", "lang", "all")))
        grouping_sets = [
            ["tokenizer", *dimensions]
            for dimensions in (("source", "lang"), ("source",), ("lang",), ())
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, "tokenizer", "source", "lang")
            .agg(
                F.get(levels, F.grouping_id().cast("int")).alias("level"),
                F.sum("documents").alias("documents"),
                F.sum("tokens").alias("tokens"),
            )
        )

    def _commits(self) -> list[str]:
        return list_folder(self._spark, f"{self._folder}/commits")

    def _totals_after(self, commits: list[str]) -> DataFrame:
        if not commits:
            return create_empty_df(self._spark, _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder}/totals/{commits[-1]}"
        )
