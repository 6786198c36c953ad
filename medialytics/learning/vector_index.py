"""A persisted IVF-PQ index for approximate nearest neighbour search over all owners' photos.

The embeddings are clustered into cells. Each is stored with a product quantisation (PQ) code, a sixteenth of its size,
that encodes its residual from the cell's centroid. A search has three steps:

1. Select the cells with the nearest centroids. There are O(sqrt(n)) cells and O(n^(1/4)) are probed, so the fraction
   of the library scanned falls as the library grows. More are probed if calibration at build time found the true
   neighbours of sample photos to be spread over more cells.
2. Select candidates using the PQ codes in those cells, without reading any embeddings.
3. Fetch only the candidates' embeddings and rerank them by exact cosine similarity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.vectors import dot
from medialytics.learning.quantiser import ProductQuantiser
from medialytics.operators.joins import lookup_join
from medialytics.operators.photo_search import SEARCH_KEY, get_top_matches
from medialytics.operators.ranking import top_per_key
from medialytics.operators.similarity import as_matrix, normalize_rows
from medialytics.sources.store import RevisionLog
from medialytics.sources.tables import create_empty_df

MAX_CELLS = 1 << 16
# Training sample sizes: per cell for the centroids, and in total for the PQ codebooks.
SAMPLE_PER_CELL = 64
CODEBOOK_SAMPLE_SIZE = 8192
# The probe count is calibrated so that the probed cells reach this recall@10 on this many sample photos.
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 128

_VECTORS_PER_TILE = 8192
_SEARCHES_PER_TILE = 512
_MAX_PRODUCTS_PER_BATCH = 1 << 22
_VECTOR_SCHEMA = "asset_id bigint, embedding array<float>, cell int, code binary"
_CELL_SCHEMA = "cell int, centre array<double>, vectors bigint"
_CANDIDATE_SCHEMA = (
    "user_id string, search_no int, asset_id bigint, cell int, estimate double"
)
_HIT_SCHEMA = (
    "user_id string, search_no int, place int, asset_id bigint, similarity double"
)


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored at ``path``. Rebuilding it does not affect searches of the previous revision.

    By default, the numbers of ``cells`` and ``probes`` (cells scanned per search) scale with the size of the
    library. ``candidates`` is the number of candidates reranked per requested hit. Use :meth:`recall` to check
    whether these settings are sufficient. Only the centroids and the codebooks are ever broadcast.
    """

    spark: SparkSession
    path: str
    cells: int | None = None
    probes: int | None = None
    candidates: int = 8

    def build(self, vectors: DataFrame) -> None:
        """Train centroids and codebooks on a bounded sample, and write all ``vectors`` clustered by cell."""
        vectors = vectors.select("asset_id", "embedding")
        with RevisionLog(self.spark, self.path).new() as folder:
            if not (count := vectors.count()):
                return
            cells = self.cells or min(MAX_CELLS, math.ceil(2 * math.sqrt(count)))
            sample_modulus = max(
                1, count // max(cells * SAMPLE_PER_CELL, CODEBOOK_SAMPLE_SIZE)
            )
            sample = workspace.materialize(
                vectors.filter(F.xxhash64("asset_id") % sample_modulus == 0)
            )
            centroids = _train_centroids(sample, cells)
            pq_sample = (
                sample.orderBy(F.xxhash64("asset_id"))
                .limit(CODEBOOK_SAMPLE_SIZE)
                .toArrow()["embedding"]
            )
            quantiser = ProductQuantiser.fit(_assign_cells(pq_sample, centroids)[1])
            # Sort by cell so that Parquet statistics let a search skip the cells it does not probe.
            encoded = (
                _encode(vectors, centroids, quantiser)
                .hint("rebalance", "cell")
                .sortWithinPartitions("cell")
            )
            encoded.write.parquet(f"{folder}/vectors")
            stored = _Stored(self.spark, folder)
            min_probes = _calibrate_probe_count(
                stored.vectors(),
                normalize_rows(as_matrix(pq_sample[-CALIBRATION_QUERIES:])),
                centroids,
            )
            stored.write_model(
                centroids,
                quantiser,
                max(min_probes, math.ceil(2 * math.sqrt(len(centroids)))),
            )

    def search(self, searches: DataFrame, k: int = 10) -> DataFrame:
        """Return ``k`` assets per search, or all if there are fewer, with their exact cosine similarities."""
        return self._search(searches, k, exhaustive=False)

    def recall(self, searches: DataFrame, k: int = 10) -> float | None:
        """Compute recall@k against an exhaustive search. This scans every embedding."""
        approximate = self.search(searches, k).select(
            *SEARCH_KEY, "asset_id", F.lit(1).alias("found")
        )
        exact = self._search(searches, k, exhaustive=True).join(
            approximate, [*SEARCH_KEY, "asset_id"], "left"
        )
        return exact.agg(F.try_divide(F.count("found"), F.count("*"))).first()[0]

    def scanned_share(self, searches: DataFrame, k: int = 10) -> float | None:
        """Return the average fraction of the library's PQ codes scanned per search."""
        stored = self._stored()
        if stored.is_empty():
            return None
        cells = stored.cells().toArrow().sort_by("cell")
        routed = self._visits(searches, cells, stored.model()[1], k).join(
            F.broadcast(stored.cells()), "cell"
        )
        total_pairs = F.count_distinct(*SEARCH_KEY) * int(
            cells["vectors"].to_numpy().sum()
        )
        return routed.agg(F.try_divide(F.sum("vectors"), total_pairs)).first()[0]

    def _search(self, searches: DataFrame, k: int, exhaustive: bool) -> DataFrame:
        stored = self._stored()
        if stored.is_empty():
            return create_empty_df(self.spark, _HIT_SCHEMA)
        cells, (quantiser, probes) = (
            stored.cells().toArrow().sort_by("cell"),
            stored.model(),
        )
        centroids = as_matrix(cells["centre"])

        def decode_vectors(block: pa.Table) -> np.ndarray:
            if exhaustive:
                return normalize_rows(as_matrix(block["embedding"]))
            codes = np.frombuffer(
                b"".join(block["code"].to_pylist()), np.uint8
            ).reshape(len(block), -1)
            return centroids[block["cell"][0].as_py()] + quantiser.decode(
                codes, centroids.shape[1]
            )

        routed = (
            _route_searches(searches, cells, len(cells), k)
            if exhaustive
            else self._visits(searches, cells, probes, k)
        )
        vectors = stored.vectors().drop("code" if exhaustive else "embedding")
        candidates = _select_candidates(
            workspace.materialize(routed),
            vectors,
            stored.cells(),
            decode_vectors,
            self.candidates * k,
        )
        return get_top_matches(
            _with_cosine_similarity(
                candidates, searches, stored.vectors(), centroids.shape[1]
            ),
            k,
        )

    def _visits(
        self, searches: DataFrame, cells: pa.Table, fitted_probes: int, k: int
    ) -> DataFrame:
        """Route searches to cells, covering at least four times the candidate count unless ``probes`` is set."""
        return _route_searches(
            searches,
            cells,
            self.probes or fitted_probes,
            k if self.probes else 4 * self.candidates * k,
        )

    def _stored(self) -> "_Stored":
        return _Stored(self.spark, RevisionLog(self.spark, self.path).latest())


@dataclass(frozen=True)
class _Stored:
    """The Parquet tables of one index revision."""

    spark: SparkSession
    folder: str

    def is_empty(self) -> bool:
        return not workspace.exists(self.spark, f"{self.folder}/vectors")

    def vectors(self) -> DataFrame:
        return self.spark.read.schema(_VECTOR_SCHEMA).parquet(f"{self.folder}/vectors")

    def cells(self) -> DataFrame:
        return self.spark.read.schema(_CELL_SCHEMA).parquet(f"{self.folder}/cells")

    def model(self) -> tuple[ProductQuantiser, int]:
        codebooks, probes = self.spark.read.parquet(f"{self.folder}/model").first()
        return ProductQuantiser(np.array(codebooks)), probes

    def write_model(
        self, centroids: np.ndarray, quantiser: ProductQuantiser, probes: int
    ) -> None:
        centroid_table = pa.table(
            {
                "cell": np.arange(len(centroids), dtype=np.int32),
                "centre": list(centroids),
            }
        )
        sizes = self.vectors().groupBy("cell").agg(F.count("*").alias("vectors"))
        self.spark.createDataFrame(centroid_table).join(sizes, "cell", "left").fillna(
            0
        ).write.parquet(f"{self.folder}/cells")
        model = pa.table(
            {"codebooks": [quantiser.codebooks.tolist()], "probes": [probes]}
        )
        self.spark.createDataFrame(model).write.parquet(f"{self.folder}/model")


def _train_centroids(sample: DataFrame, cells: int) -> np.ndarray:
    """Run k-means on the normalised vectors and return about ``cells`` unit-length centroids."""
    training = sample.select(array_to_vector("embedding").alias("raw"))
    unit_vectors = Normalizer(inputCol="raw", outputCol="features").transform(training)
    centroids = np.array(
        KMeans(k=max(2, cells), initMode="random", maxIter=6, seed=0)
        .fit(unit_vectors)
        .clusterCenters()
    )
    # Avoid division by zero, since opposite vectors can average to zero.
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _iter_batches(rows: pa.Array | pa.RecordBatch, cells: int) -> Iterator:
    """Split ``rows`` into batches small enough to multiply with all centroids at once."""
    batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // cells)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _assign_cells(
    embeddings: pa.Array, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalised vector's nearest cell and its residual from that cell's centroid."""
    cell_ids = np.concatenate(
        [
            (as_matrix(batch) @ centroids.T).argmax(1)
            for batch in _iter_batches(embeddings, len(centroids))
        ]
    )
    return cell_ids, normalize_rows(as_matrix(embeddings)) - centroids[cell_ids]


def _encode(
    vectors: DataFrame, centroids: np.ndarray, quantiser: ProductQuantiser
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids, residuals = _assign_cells(batch["embedding"], centroids)
            codes = pa.array(map(bytes, quantiser.encode(residuals)), pa.binary())
            yield batch.append_column(
                "cell", pa.array(cell_ids, pa.int32())
            ).append_column("code", codes)

    return vectors.mapInArrow(encode, _VECTOR_SCHEMA)


def _calibrate_probe_count(
    vectors: DataFrame, queries: np.ndarray, centroids: np.ndarray
) -> int:
    """Return the probe count at which ``queries`` reach the target recall, using one pass over all vectors."""

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, vector_idx, products = _top_inner_products(
                queries, normalize_rows(as_matrix(batch["embedding"])), 11
            )
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "cell": batch["cell"].take(vector_idx),
                    "product": products,
                }
            )

    candidates = vectors.select("embedding", "cell").mapInArrow(
        find_neighbours, "trial bigint, cell int, product double"
    )
    # Skip the top match, which is the query photo itself.
    neighbours = (
        top_per_key(candidates, ["trial"], [F.desc("product"), "cell"], 11)
        .filter(F.col("place") > 1)
        .collect()
    )
    cell_ranks = np.argsort(-queries @ centroids.T, axis=1).argsort(axis=1)
    return 1 + math.ceil(
        np.quantile(
            [cell_ranks[row.trial, row.cell] for row in neighbours] or [0],
            TARGET_RECALL,
        )
    )


def _route_searches(
    searches: DataFrame, cells: pa.Table, probes: int, min_vectors: int
) -> DataFrame:
    """Return one row per search and probed cell: the nearest ``probes`` cells, or more to cover ``min_vectors``."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = as_matrix(cells["centre"])
        for chunk in (
            chunk for batch in batches for chunk in _iter_batches(batch, len(cells))
        ):
            order = np.argsort(
                -as_matrix(chunk["probe"]) @ centroids.T, axis=1, kind="stable"
            )
            sizes = cells["vectors"].to_numpy()[order]
            probe_mask = (
                (np.arange(len(cells)) < probes)
                | (sizes.cumsum(axis=1) - sizes < min_vectors)
            ) & (sizes > 0)
            yield chunk.take(np.nonzero(probe_mask)[0]).append_column(
                "cell", pa.array(order[probe_mask], pa.int32())
            )

    return searches.mapInArrow(route, f"{searches.schema.toDDL()}, cell int")


def _select_candidates(
    routed: DataFrame,
    vectors: DataFrame,
    cells: DataFrame,
    decode_vectors: Callable[[pa.Table], np.ndarray],
    length: int,
) -> DataFrame:
    """Return the top ``length`` assets in each search's probed cells, scored on the output of ``decode_vectors``."""

    def score_tile(search_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        vector_block = vector_block.sort_by("asset_id")
        query_idx = np.empty(0, int)
        vector_idx = np.empty(0, int)
        scores = np.empty(0)
        if len(search_block) and len(vector_block):
            query_idx, vector_idx, scores = _top_inner_products(
                normalize_rows(as_matrix(search_block["probe"])),
                decode_vectors(vector_block),
                length,
            )
        key_columns = [
            *search_block.select(SEARCH_KEY).take(query_idx).columns,
            *vector_block.select(["asset_id", "cell"]).take(vector_idx).columns,
        ]
        return pa.table(
            [*key_columns, scores], [*SEARCH_KEY, "asset_id", "cell", "estimate"]
        )

    # Split skewed cells into blocks on both sides, so a task holds at most one block of each at a time.
    block_counts = cells.join(routed.groupBy("cell").count(), "cell").select(
        "cell",
        F.ceil(F.col("vectors") / _VECTORS_PER_TILE).alias("vector_blocks"),
        F.ceil(F.col("count") / _SEARCHES_PER_TILE).alias("search_blocks"),
    )
    probed_cells = block_counts.toArrow()
    vectors = vectors.filter(F.col("cell").isin(probed_cells["cell"].to_pylist()))
    search_tiles = _group_by_block_pair(
        routed, probed_cells, F.xxhash64(*SEARCH_KEY), "search", "vector"
    )
    vector_tiles = _group_by_block_pair(
        vectors, probed_cells, F.xxhash64("asset_id"), "vector", "search"
    )
    scored = search_tiles.cogroup(vector_tiles).applyInArrow(
        score_tile, _CANDIDATE_SCHEMA
    )
    return top_per_key(
        scored, SEARCH_KEY, [F.desc("estimate"), "asset_id"], length
    ).select(*SEARCH_KEY, "asset_id", "cell")


def _group_by_block_pair(
    rows: DataFrame, probed_cells: pa.Table, key_hash: Column, side: str, other: str
) -> GroupedData:
    """Hash each row to a block of its ``side``, replicate it for every block of the ``other``, and group by tile."""
    tile_key = ("cell", "search_block", "vector_block")
    spark = rows.sparkSession
    return (
        rows.join(F.broadcast(spark.createDataFrame(probed_cells)), "cell")
        .withColumn(f"{side}_block", F.pmod(key_hash, F.col(f"{side}_blocks")))
        .withColumn(
            f"{other}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)),
        )
        .repartition(workspace.get_task_count(spark), *tile_key)
        .groupBy(*tile_key)
    )


def _top_inner_products(
    probes: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, vector index and scaled inner product of the top ``count`` vectors per query.

    ``probes`` holds the query vectors. Ties are broken by the lowest vector index.
    """
    # Rounding error in a matrix product varies by position. Integer values are exact, so tiling cannot change results.
    products = np.rint(probes * 2**18) @ np.rint(vectors * 2**18).T
    top_k = min(count, len(vectors))
    vector_idx = np.argpartition(
        np.arange(len(vectors)) / len(vectors) - products, top_k - 1, axis=1
    )[:, :top_k].ravel()
    query_idx = np.repeat(np.arange(len(probes)), top_k)
    return query_idx, vector_idx, products[query_idx, vector_idx]


def _with_cosine_similarity(
    candidates: DataFrame, searches: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    candidates, metrics = workspace.materialize_with_metrics(
        candidates, cells=F.collect_set("cell")
    )
    embeddings = vectors.filter(F.col("cell").isin(metrics["cells"])).select(
        "asset_id", "embedding"
    )
    candidate_vectors = lookup_join(candidates, embeddings, ["asset_id"], "inner")
    pairs = lookup_join(
        candidate_vectors,
        searches.withColumn("probe_square", dot("probe", "probe", dimensions)),
        SEARCH_KEY,
        "inner",
    )
    norm_product = F.sqrt(
        dot("embedding", "embedding", dimensions) * F.col("probe_square")
    )
    return pairs.select(
        *SEARCH_KEY,
        "asset_id",
        (dot("embedding", "probe", dimensions) / norm_product).alias("similarity"),
    )
