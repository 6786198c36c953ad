"""Search over a sharded index with an arbitrary number of queries.

Rows are hash-partitioned by id, so shard size stays bounded even if most vectors are identical. Queries are written
once to shared storage. Each task loads one shard and streams the queries in batches, so neither side is replicated
by a shuffle or broadcast.
"""

import math
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.operators.ranking import top_per_key
from medialytics.sources.file_tree import open_file
from medialytics.workspace import materialize, get_task_count

# Takes a shard and an iterator of query batches, and yields the hits for each batch.
SearchFn = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def build_shards(
    df: DataFrame,
    shard_size: int,
    build_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition ``df`` into shards of about ``shard_size`` rows, keyed by ``shard``, and apply ``build_fn`` to each."""
    deduplicated = _deduplicate_by_id(df)
    num_shards = max(1, math.ceil(deduplicated.count() / shard_size))
    sharded = deduplicated.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    return (
        sharded.repartition(get_task_count(df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(build_fn, schema)
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    batch_size: int,
    search_fn: SearchFn,
    score_type: str,
) -> DataFrame:
    """Run ``search_fn`` on each shard and return ``query_id``, ``vec_id`` and a ``score`` of type ``score_type``."""
    paths = [
        unquote(uri).removeprefix("file:")
        for uri in materialize(_deduplicate_by_id(queries)).inputFiles()
    ]

    def iter_query_batches() -> Iterator[pa.Table]:
        for path in paths:
            with open_file(path) as file:
                yield from map(
                    pa.table,
                    pq.ParquetFile(file).iter_batches(batch_size, use_threads=False),
                )

    def search_shard(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hits in search_fn(
            pa.Table.from_batches(shard_batches), iter_query_batches()
        ):
            yield from hits.to_batches()

    shards = index.repartition(get_task_count(index.sparkSession), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        search_shard, f"query_id long, vec_id long, score {score_type}"
    )


def merge_hits(hits: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` hits per query across all shards, with a 1-based ``rank``. Ties go to the smaller id."""
    top_hits = top_per_key(hits, ["query_id"], [order_by, "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def filter_finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for rows with a non-null id and only finite components."""
    double_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    return double_vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``vec_id``: the smallest when ordered by the remaining columns."""
    value_columns = [column for column in df.columns if column != "vec_id"]
    return (
        df.groupBy("vec_id")
        .agg(F.min(F.struct(*value_columns)).alias("row"))
        .select("vec_id", "row.*")
    )
