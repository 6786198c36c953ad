"""Single-layer convolutional vision models whose 8x8 filters are loaded from a table, one per row.

Each filter slides over the sum of an image's RGB channels. Its response to a window is the weighted sum plus its
bias, and it activates where that is positive. Its score is the weighted sum divided by the maximum possible sum.
All sums are exact integers: float32 is used only if it can represent the largest possible sum exactly.
"""

import hashlib
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.jobs.photo_index import VisionModels
from medialytics.sources.png import SIGNATURE, decode_png

FILTER_SIZE = 8
MAX_FILTERS = 10_000

_MAX_BRIGHTNESS = 3 * 255
_WINDOWS_PER_BATCH = 16_384


def build_filter_models(filters: DataFrame) -> VisionModels:
    """Build models from a ``vision_filters`` table, versioned by a hash of the filter rows.

    Filters of an unknown kind, or without exactly 64 non-null weights, are skipped.
    """
    has_valid_weights = (F.size("weights") == FILTER_SIZE * FILTER_SIZE) & F.forall(
        "weights", F.isnotnull
    )
    valid_filters = filters.filter(
        F.col("kind").isin("face", "object", "search") & has_valid_weights
    )
    rows = (
        valid_filters.orderBy("filter_id").limit(MAX_FILTERS + 1).toArrow().to_pylist()
    )
    if len(rows) > MAX_FILTERS:
        raise ValueError(
            f"models of more than {MAX_FILTERS} filters are too large to send to every task"
        )
    version = f"filters-{hashlib.sha256(repr(rows).encode()).hexdigest()[:8]}"
    return VisionModels(version, partial(FilterBank, rows), SIGNATURE)


class FilterBank:
    """Image analyser backed by convolution filters. Each image is decoded and convolved once for all three models."""

    def __init__(self, filters: list[dict]):
        weights = np.array([row["weights"] for row in filters], float).reshape(
            -1, FILTER_SIZE * FILTER_SIZE
        )
        fits_float32 = (
            np.abs(weights).sum(axis=1).max(initial=0) * _MAX_BRIGHTNESS <= 2**24
        )
        self._weights = weights.astype(np.float32 if fits_float32 else float)
        self._biases = np.array([row["bias"] for row in filters])
        self._kinds, self._labels = (
            np.array([row[name] for row in filters], object)
            for name in ("kind", "label")
        )
        self._is_face, self._is_search = self._kinds == "face", self._kinds == "search"
        self._greatest = (
            np.maximum(weights.clip(min=0).sum(axis=1), 1) * _MAX_BRIGHTNESS
        )
        self._image = self._peaks = self._faces = None

    def embed(self, image: bytes) -> list[float]:
        """Return each search filter's maximum response, or an empty list if the image is smaller than a window."""
        self._look_at(image)
        return (self._peaks + self._biases)[
            self._is_search & np.isfinite(self._peaks)
        ].tolist()

    def detect_faces(self, image: bytes) -> list[dict]:
        """Return windows that activate a face filter, in row-major order, with search filter sums as embeddings."""
        self._look_at(image)
        return self._faces

    def detect_objects(self, image: bytes) -> list[dict]:
        """Return the maximum response and its score for each label with an activated filter, sorted by label."""
        self._look_at(image)
        responses = self._peaks + self._biases
        scores = self._peaks / self._greatest
        activated = (
            (self._kinds == "object")
            & (responses > 0)
            & np.not_equal(self._labels, None)
        )
        detections = sorted(
            zip(
                self._labels[activated],
                responses[activated].tolist(),
                scores[activated].tolist(),
            )
        )
        best_by_label = {
            label: {"label": label, "score": score, "response": response}
            for label, response, score in detections
        }
        return list(best_by_label.values())

    def _look_at(self, image: bytes) -> None:
        """Convolve the image in batches of rows, caching each filter's maximum sum and the detected faces."""
        if image is self._image:
            return
        red, green, blue = decode_png(image).transpose(2, 0, 1)
        brightness = red.astype(self._weights.dtype) + green + blue
        max_sums = np.full(len(self._weights), -np.inf)
        faces = []
        if min(brightness.shape) >= FILTER_SIZE:
            windows = np.lib.stride_tricks.sliding_window_view(
                brightness, (FILTER_SIZE, FILTER_SIZE)
            )
            rows_per_batch = max(1, _WINDOWS_PER_BATCH // windows.shape[1])
            for row_offset in range(0, len(windows), rows_per_batch):
                # One column per window keeps memory access contiguous for both the pixel copy and the max reduction.
                sums = self._weights @ windows[
                    row_offset : row_offset + rows_per_batch
                ].transpose(2, 3, 0, 1).reshape(FILTER_SIZE * FILTER_SIZE, -1)
                max_sums = np.maximum(max_sums, sums.max(axis=1))
                faces += self._faces_among(sums, row_offset, windows.shape[1])
        self._image, self._peaks, self._faces = image, max_sums, faces

    def _faces_among(self, sums: np.ndarray, row_offset: int, width: int) -> list[dict]:
        activated = (sums[self._is_face] + self._biases[self._is_face, None] > 0).any(
            axis=0
        )
        return [
            {
                "score": float((sums[:, window] / self._greatest)[self._is_face].max()),
                "embedding": sums[self._is_search, window].tolist(),
                "x": window % width,
                "y": row_offset + window // width,
            }
            for window in np.flatnonzero(activated).tolist()
        ]
