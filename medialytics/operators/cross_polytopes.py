"""Cross-polytope LSH (Andoni et al. 2015) for bucketing moderately similar vectors.

A vector hashes to the nearest vertex of a set of randomly rotated cross-polytopes. For the same bucket count, two faces
of one person collide far more often than with hyperplane LSH, so fewer hash tables reach the same recall.

For each owner, the bucket count is chosen to meet a target bucket size, and the table count to stay within the miss
rate. Every owner therefore gets the same recall guarantee, and comparisons per point grow only with about the fifth
root of the owner's point count. An owner that fits in one bucket needs one table and has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.operators.joins import lookup_join
from medialytics.operators.similarity import LshScheme, as_matrix

# Cap each hash at 2 ** 10 vertices, where hashing a point costs about as much as comparing it with its bucket.
_HASH_BITS = 10
_SIMULATION_TRIALS = 4000


@dataclass(frozen=True)
class CrossPolytopeLsh(LshScheme):
    """LSH scheme that matches points sharing a bucket if their cosine similarity is at least ``threshold``.

    Buckets hold up to about ``bucket_rows`` points. A pair with similarity ``assured`` is missed with probability
    ``miss_rate``, and closer pairs less often. ``block_rows`` limits the tile size and never affects results.
    """

    threshold: float
    assured: float
    miss_rate: float = 0.01
    bucket_rows: int = 512
    block_rows: int = 2048

    def buckets(self, points: DataFrame) -> DataFrame:
        """Return one row per point and hash table, with the zero-based table index ``turn`` and the ``bucket``."""
        collision_probs = self.collision_chances()

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_rotation = cache(_build_rotation_matrix)
            for batch in batches:
                for bits in batch["bits"].unique().to_pylist():
                    subset = batch.filter(
                        batch["bits"].to_numpy() == bits
                    ).drop_columns("bits")
                    vectors = as_matrix(subset["embedding"])
                    for table in range(self.tables(bits, collision_probs)):
                        bucket = table_ids = np.full(len(subset), table)
                        for part, width in enumerate(_hash_widths(bits)):
                            bucket = bucket << width | _find_nearest_vertex(
                                vectors
                                @ get_rotation(vectors.shape[1], width, table, part)
                            )
                        yield subset.append_column(
                            "turn", pa.array(table_ids)
                        ).append_column("bucket", pa.array(bucket))

        bits = F.ceil(F.log2(F.ceil(F.count("*") / self.bucket_rows))).alias("bits")
        points_with_bits = lookup_join(
            points, points.groupBy("owner_id").agg(bits), ["owner_id"]
        )
        return points_with_bits.mapInArrow(
            assign_buckets,
            f"{points.schema.toNullable().toDDL()}, turn bigint, bucket bigint",
        )

    def collision_chances(self) -> dict[int, float]:
        """Estimate by simulation the collision probability at ``assured`` similarity for each hash width in bits."""
        left, noise = np.random.default_rng(0).standard_normal(
            (2, _SIMULATION_TRIALS, 1 << _HASH_BITS - 1), np.float32
        )
        right = self.assured * left + math.sqrt(1 - self.assured**2) * noise
        slices = {width: slice(1 << width - 1) for width in range(1, _HASH_BITS + 1)}
        return {
            width: np.mean(
                _find_nearest_vertex(left[:, axes])
                == _find_nearest_vertex(right[:, axes])
            )
            for width, axes in slices.items()
        }

    def tables(self, bits: int, collision_probs: dict[int, float]) -> int:
        """Return how many independent hash tables of ``2 ** bits`` buckets are needed to stay within the miss rate."""
        table_prob = math.prod(collision_probs[width] for width in _hash_widths(bits))
        return (
            1
            if table_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-table_prob))
        )


def _hash_widths(bits: int) -> list[int]:
    return [min(_HASH_BITS, remaining) for remaining in range(bits, 0, -_HASH_BITS)]


def _build_rotation_matrix(
    dimensions: int, width: int, table: int, part: int
) -> np.ndarray:
    """Stack the axes of enough random rotations, as columns, to give ``2 ** width`` vertices."""
    num_axes = 1 << width - 1
    samples = np.random.default_rng([table, part]).standard_normal(
        (-(-num_axes // dimensions), dimensions, dimensions)
    )
    return np.hstack(np.linalg.qr(samples).Q)[:, :num_axes]


def _find_nearest_vertex(projections: np.ndarray) -> np.ndarray:
    """Return each row's nearest vertex index, which encodes the axis and sign of its largest-magnitude projection."""
    axis = np.abs(projections).argmax(axis=1)
    return 2 * axis + (projections[np.arange(len(axis)), axis] > 0)
