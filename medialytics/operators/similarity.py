"""Scalable vector similarity search within each owner's collection.

Points have ``owner_id``, a unique ``id`` and an ``embedding``. An :class:`LshScheme` defines which of them match.

* Each point is hashed to a few buckets. An owner's bucket count is proportional to its number of points.
* Each bucket is compared as one tile with a single matrix product, and the task emits only the matches.
* An oversized bucket, such as a long burst of near-duplicates, is split into blocks that are compared
  pairwise in separate tiles. No candidate is dropped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.operators.graph import label_components, connected_components
from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.workspace import materialize, materialize_with_metrics, get_task_count

BUCKET_KEY = ("owner_id", "bucket")

_BUCKETS_PER_BLOCK = 4
_CONNECTING_BANDS = 4
_DENSE_PAIRS_THRESHOLD = 16


class LshScheme(Protocol):
    """A locality-sensitive hashing (LSH) scheme with a cosine similarity threshold and a maximum block size."""

    threshold: float
    block_rows: int

    def buckets(self, points: DataFrame) -> DataFrame:
        """Return one row per point and ``bucket``, with ``turn`` indexing each point's buckets from 0."""

    def confirms(
        self, embeddings: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the matches among a bucket's pairs that meet the threshold."""
        return np.ones(len(left), bool)


@dataclass(frozen=True)
class HyperplaneLsh(LshScheme):
    """Random-hyperplane LSH for near-duplicate detection (Charikar 2002).

    Two vectors match if their cosine similarity is at least ``threshold`` and they share a hash code in some band.
    The hyperplanes are fixed, so a match depends only on the two vectors, and their codes can be persisted.
    ``miss_rate`` is the false negative rate for a pair exactly at the threshold; more similar pairs are missed
    less often. More ``planes`` per band reduce collisions between dissimilar vectors but require more bands.
    ``block_rows`` limits the tile size and never affects the result.
    """

    threshold: float
    planes: int
    miss_rate: float = 0.005
    block_rows: int = 2048

    @property
    def bands(self) -> int:
        """Number of independent bands needed to stay within the miss rate."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.planes
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return a hash code per vector and band, encoding the band index and one sign bit per hyperplane."""
        normals = np.random.default_rng(0).standard_normal(
            (vectors.shape[1], self.bands * self.planes)
        )
        sign_bits = (vectors @ normals > 0).reshape(
            len(vectors), self.bands, self.planes
        )
        return sign_bits @ (1 << np.arange(self.planes)) + (
            np.arange(self.bands) << self.planes
        )

    def with_codes(self, points: DataFrame) -> DataFrame:
        """Add a ``codes`` column with each point's hash codes."""

        def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "codes", pa.array(list(self.codes(as_matrix(batch["embedding"]))))
                )

        return points.mapInArrow(
            add_codes, f"{points.schema.toDDL()}, codes array<bigint>"
        )

    def buckets(self, points: DataFrame) -> DataFrame:
        """Hash codes into buckets, scaling the bucket count per owner so that a small collection is a single tile."""
        full_blocks = F.floor(F.count("*") / self.block_rows)
        bucket_counts = points.groupBy("owner_id").agg(
            (1 + full_blocks * self.bands * _BUCKETS_PER_BLOCK).alias("buckets")
        )
        bucket_ids = F.array_distinct(
            F.transform("codes", lambda code: F.pmod(F.xxhash64(code), "buckets"))
        )
        hashed_points = lookup_join(
            self.with_codes(points), bucket_counts, ["owner_id"]
        )
        return hashed_points.select(
            *points.columns, F.posexplode(bucket_ids).alias("turn", "bucket")
        )

    def confirms(
        self, embeddings: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that share a code. The rest are accidental bucket collisions and must not match."""
        unmatched = np.arange(len(left))
        for band_codes in self.codes(embeddings).T:
            unmatched = unmatched[
                band_codes[left[unmatched]] != band_codes[right[unmatched]]
            ]
        shares_code = np.ones(len(left), bool)
        shares_code[unmatched] = False
        return shares_code


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows so that their dot products are cosine similarities."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def apply_to_tiles(
    rows: DataFrame,
    tile: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each tile. Tiles are compute-heavy for their size, so repartition them across all tasks."""
    repartitioned = rows.repartition(get_task_count(rows.sparkSession), *tile)
    return repartitioned.groupBy(*tile).applyInArrow(function, schema)


def find_similar_pairs(points: DataFrame, similarity: LshScheme) -> DataFrame:
    """Return distinct matching pairs as ``owner_id``, ``left``, ``right`` and ``similarity``, with ``left < right``."""
    blocks, _ = _split_into_blocks(_assign_buckets(points, similarity), similarity)
    matches = _match_tiles(_replicate_to_tiles(blocks, F.col("blocks")), similarity)
    return matches.groupBy("owner_id", "left", "right").agg(
        F.max("similarity").alias("similarity")
    )


def find_spanning_edges(
    points: DataFrame, similarity: LshScheme, earlier: DataFrame | None = None
) -> DataFrame:
    """Return ``left``, ``right`` edges that yield the same connected components as :func:`find_similar_pairs`.

    Each tile returns a spanning forest instead of all its pairs. In the oversized buckets of a few bands, each block
    is first compared with itself. Block assignment varies by band, which is enough to connect a dense cluster.
    Then, in all bands, only points outside a bucket's largest component are compared with the other blocks.

    ``earlier`` points carry their known component ``root`` and are compared with ``points`` but not with each other.
    """
    blocks, any_oversized = _split_into_blocks(
        _assign_buckets(points, similarity, earlier), similarity
    )
    first_pass = blocks.filter(
        (F.col("blocks") == 1) | (F.col("turn") < _CONNECTING_BANDS)
    )
    intra_block_edges = _match_tiles(
        _build_diagonal_tiles(first_pass), similarity, spanning=True
    )
    if not any_oversized:
        return intra_block_edges
    intra_block_edges = materialize(intra_block_edges)
    oversized = blocks.filter(F.col("blocks") > 1).drop("block", "blocks")
    known_edges = (
        intra_block_edges
        if earlier is None
        else union_by_name(
            [intra_block_edges, earlier.select("id", "root").toDF("left", "right")]
        )
    )
    remaining_edges = _match_tiles(
        _build_unresolved_tiles(
            oversized, connected_components(known_edges), similarity
        ),
        similarity,
        spanning=True,
    )
    return intra_block_edges.unionByName(remaining_edges)


def _assign_buckets(
    points: DataFrame, similarity: LshScheme, earlier: DataFrame | None = None
) -> DataFrame:
    """Assign points to buckets and materialize the buckets that contain at least one new point."""
    columns = ("owner_id", "id", "embedding")
    new_points = points.select(*columns, F.lit(True).alias("is_new"))
    if earlier is None:
        return materialize(similarity.buckets(new_points))
    bucketed = materialize(
        similarity.buckets(new_points.union(earlier.select(*columns, F.lit(False))))
    )
    return materialize(
        lookup_join(
            bucketed,
            bucketed.filter("is_new").select(*BUCKET_KEY).distinct(),
            BUCKET_KEY,
            "left_semi",
        )
    )


def _split_into_blocks(
    bucketed: DataFrame, similarity: LshScheme
) -> tuple[DataFrame, bool]:
    """Add each point's ``block`` and the number of ``blocks`` in its bucket; also return whether any bucket was split."""
    block_counts = bucketed.groupBy(*BUCKET_KEY).agg(
        _count_blocks(F.count("*"), similarity).alias("blocks")
    )
    oversized, metrics = materialize_with_metrics(
        block_counts.filter(F.col("blocks") > 1), buckets=F.count("*")
    )
    with_block_counts = lookup_join(bucketed, oversized, BUCKET_KEY).withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))
    )
    return (
        with_block_counts.withColumn("block", _hash_to_block(F.col("blocks"))),
        metrics["buckets"] > 0,
    )


def _count_blocks(rows: Column, similarity: LshScheme) -> Column:
    return F.ceil(rows / similarity.block_rows)


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "id"), num_blocks)


def _build_diagonal_tiles(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns({"low": F.col("block"), "high": F.col("block")})


def _replicate_to_tiles(blocks: DataFrame, num_partners: Column) -> DataFrame:
    """Replicate each point to the tiles that pair its block with the first ``num_partners`` blocks of the bucket."""
    replicated = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _build_unresolved_tiles(
    points: DataFrame, components: DataFrame, similarity: LshScheme
) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs with both points in its largest component."""
    labeled = points.join(components.withColumnRenamed("node", "id"), "id", "left")
    labeled = materialize(labeled.withColumn("root", F.coalesce("root", "id")))
    block_layout = (
        labeled.groupBy(*BUCKET_KEY, "root")
        .count()
        .groupBy(*BUCKET_KEY)
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            _count_blocks(F.max("count"), similarity).alias("main_blocks"),
            _count_blocks(F.sum("count") - F.max("count"), similarity).alias(
                "other_blocks"
            ),
        )
        .filter(F.col("other_blocks") > 0)
    )
    in_main_component = F.col("root") == F.col("main_root")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    blocks = lookup_join(labeled, block_layout, BUCKET_KEY, "inner").withColumn(
        "block",
        F.when(in_main_component, other_blocks + _hash_to_block(main_blocks)).otherwise(
            _hash_to_block(other_blocks)
        ),
    )
    return _replicate_to_tiles(
        blocks,
        F.when(in_main_component, other_blocks).otherwise(other_blocks + main_blocks),
    )


def _match_tiles(
    tiles: DataFrame, similarity: LshScheme, spanning: bool = False
) -> DataFrame:
    """Find matches between each tile's ``low`` and ``high`` blocks, which may be the same block."""

    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        embeddings = as_matrix(tile["embedding"])
        unit_vectors = normalize_rows(embeddings)
        low, high = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
            for side in ("low", "high")
        )
        is_new = tile["is_new"].to_numpy()
        comparisons = [
            (low[is_new[low]], high),
            (low[~is_new[low]], high[is_new[high]]),
        ]
        if spanning:
            roots = _label_tile_components(
                embeddings, unit_vectors, comparisons, similarity
            )
            right = np.flatnonzero(roots != np.arange(len(tile)))
            left = roots[right]
        else:
            pairs = (
                _find_matching_pairs(unit_vectors, *comparison, similarity)
                for comparison in comparisons
            )
            src, dst, cosines = map(np.concatenate, zip(*pairs))
            match_indices = (
                np.flatnonzero(src < dst)
                if tile["low"][0] == tile["high"][0]
                else np.arange(len(src))
            )
            match_indices = match_indices[
                similarity.confirms(embeddings, src[match_indices], dst[match_indices])
            ]
            left = np.minimum(src[match_indices], dst[match_indices])
            right = np.maximum(src[match_indices], dst[match_indices])
        ids = tile["id"]
        edges = {
            "owner_id": tile["owner_id"].take(left),
            "left": ids.take(left),
            "right": ids.take(right),
        }
        return pa.table(
            edges if spanning else edges | {"similarity": cosines[match_indices]}
        )

    tile_keys = [*BUCKET_KEY, "low", "high"]
    id_type = tiles.schema["id"].dataType.simpleString()
    schema = f"owner_id string, left {id_type}, right {id_type}" + (
        "" if spanning else ", similarity double"
    )
    return apply_to_tiles(
        tiles.select(*tile_keys, "block", "id", "embedding", "is_new"),
        tile_keys,
        match_tile,
        schema,
    )


def _find_matching_pairs(
    unit_vectors: np.ndarray,
    src_indices: np.ndarray,
    dst_indices: np.ndarray,
    similarity: LshScheme,
) -> tuple:
    """Return both indices and the cosine similarity of each pair across the two index sets that meets the threshold."""
    cosines = unit_vectors[src_indices] @ unit_vectors[dst_indices].T
    rows, columns = np.nonzero(cosines >= similarity.threshold)
    return src_indices[rows], dst_indices[columns], cosines[rows, columns]


def _label_tile_components(
    embeddings: np.ndarray,
    unit_vectors: np.ndarray,
    comparisons: list,
    similarity: LshScheme,
) -> np.ndarray:
    """Label each point in a tile with the lowest index in its component, using matches in ``comparisons`` as edges.

    Dense tiles are first merged using one pair per point, so only pairs still in different components are enumerated.
    """
    roots = np.arange(len(unit_vectors))
    for src_indices, dst_indices in comparisons:
        candidate_mask = (
            unit_vectors[src_indices] @ unit_vectors[dst_indices].T
            >= similarity.threshold
        )
        is_dense = np.count_nonzero(candidate_mask) > _DENSE_PAIRS_THRESHOLD * len(
            unit_vectors
        )
        for select_pairs in (
            (_find_first_matches, np.nonzero) if is_dense else (np.nonzero,)
        ):
            candidate_mask &= roots[src_indices, None] != roots[dst_indices]
            if candidate_mask.any():
                rows, columns = select_pairs(candidate_mask)
                src, dst = src_indices[rows], dst_indices[columns]
                is_match = similarity.confirms(embeddings, src, dst)
                roots = label_components(
                    len(roots), roots[src[is_match]], roots[dst[is_match]]
                )[roots]
    return roots


def _find_first_matches(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first true value in each row and in each column."""
    rows = np.flatnonzero(close.any(axis=1))
    columns = np.flatnonzero(close.any(axis=0))
    return np.append(rows, close.argmax(axis=0)[columns]), np.append(
        close.argmax(axis=1)[rows], columns
    )
