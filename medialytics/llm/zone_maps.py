"""Integer vectors in blocks along the Hilbert curve, each block with the box that holds it.

A box bounds the distances from all its vectors to a point, so a search can rule out far points for a whole block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
)
from medialytics.llm.hilbert import hilbert_keys
from medialytics.workspace import materialize, get_task_count

_BLOCK_SCHEMA = "vec_ids array<long>, points binary, low array<int>, high array<int>"
_KEY_BITS = 256
_MAX_BITS_PER_AXIS = 16


class Block(NamedTuple):
    """Vectors that are neighbours on the curve, and the ``low`` and ``high`` corners of their box."""

    vec_ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def distance_bounds(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest squared distance that a point of the box can have from each target."""
        below = self.low - targets
        above = targets - self.high
        return (np.maximum(below, above).clip(min=0) ** 2).sum(axis=1), (
            np.minimum(below, above) ** 2
        ).sum(axis=1)

    def least_excess(self, targets: np.ndarray, rival: np.ndarray) -> np.ndarray:
        """The least by which a point of the box is farther from each target than from ``rival``, in squared distance.

        That difference is linear in the point, so it is least in a corner (Kanungo et al. 2002).
        """
        return np.minimum(
            *(
                (side - targets) ** 2 - (side - rival) ** 2
                for side in (self.low, self.high)
            )
        ).sum(axis=1)


def build_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """A stored table with one row for each block of at most ``block_rows`` vectors.

    ``vectors`` has ``vec_id`` and an integer ``vector`` of one length, without nulls, and should be stored. The curve
    is cut into ranges of equal size, also inside a crowd of equal vectors. Vectors so far apart that their squared
    distance might not fit 64 bits are refused.
    """
    low, high = _compute_bounding_box(vectors)
    if sum(side * side for side in (high - low).tolist()) >= 1 << 63:
        raise OverflowError(
            "these vectors are too far apart for exact 64-bit distances"
        )
    bits = int(np.clip(_KEY_BITS // max(len(low), 1), 1, _MAX_BITS_PER_AXIS))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"])
            keys = hilbert_keys(((points - low) << bits) // (high - low + 1), bits)
            yield pa.record_batch(
                {
                    "key": _pack_rows(keys),
                    "vec_id": batch["vec_id"],
                    "point": _pack_rows(points),
                }
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = from_binary_array(batch["point"], np.int32)[0].reshape(
                len(batch), -1
            )
            starts = np.arange(0, len(batch), block_rows)
            edges = np.append(starts, len(batch))
            corner_edges = np.arange(len(starts) + 1) * len(low)
            yield pa.record_batch(
                {
                    "vec_ids": to_list_array(batch["vec_id"].to_numpy(), edges),
                    "points": to_binary_array(points.ravel(), edges * len(low)),
                    "low": to_list_array(
                        np.minimum.reduceat(points, starts).ravel(), corner_edges
                    ),
                    "high": to_list_array(
                        np.maximum.reduceat(points, starts).ravel(), corner_edges
                    ),
                }
            )

    keyed = vectors.mapInArrow(add_keys, "key binary, vec_id long, point binary")
    along_curve = keyed.repartitionByRange(
        get_task_count(vectors.sparkSession), "key", "vec_id"
    )
    return materialize(
        along_curve.sortWithinPartitions("key", "vec_id")
        .drop("key")
        .mapInArrow(cut, _BLOCK_SCHEMA)
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Inside a task: the rows of :func:`build_blocks` as 64-bit arrays."""
    for batch in batches:
        vec_ids, edges = from_list_array(batch["vec_ids"])
        points = from_binary_array(batch["points"], np.int32)[0].reshape(
            len(vec_ids), -1
        )
        for start, stop, *corners in zip(
            edges, edges[1:], _to_matrix(batch["low"]), _to_matrix(batch["high"])
        ):
            yield Block(
                vec_ids[start:stop],
                *(values.astype(np.int64) for values in (points[start:stop], *corners))
            )


def _compute_bounding_box(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The box around all vectors. One row for each dimension is collected."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in (_to_matrix(batch["vector"]) for batch in batches):
            yield pa.record_batch(
                {
                    "axis": np.arange(points.shape[1]),
                    "low": points.min(0),
                    "high": points.max(0),
                }
            )

    sides = vectors.select("vector").mapInArrow(
        extremes, "axis long, low int, high int"
    )
    box = (
        sides.groupBy("axis")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .toArrow()
        .sort_by("axis")
    )
    return box["low"].to_numpy().astype(np.int64), box["high"].to_numpy().astype(
        np.int64
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return from_list_array(lists)[0].reshape(len(lists), -1)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
