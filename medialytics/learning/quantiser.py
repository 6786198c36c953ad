"""Product quantisation (Jégou, Douze and Schmid 2011): compress vectors to one byte per four dimensions."""

from dataclasses import dataclass

import numpy as np

SUBVECTOR_DIMENSIONS = 4

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class ProductQuantiser:
    """Quantiser with one codebook per subspace. Each subvector is approximated by its nearest codeword."""

    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "ProductQuantiser":
        """Fit a codebook for each subspace with k-means. ``sample`` must already be shuffled."""
        subvectors = _split_subvectors(sample)
        codebooks = subvectors[:, :_CODEBOOK_SIZE].copy()
        for values, codebook in zip(subvectors, codebooks):
            for _ in range(_KMEANS_ITERATIONS):
                assignments = _nearest_codewords(values, codebook)
                sums = np.zeros_like(codebook)
                np.add.at(sums, assignments, values)
                cluster_ids, cluster_sizes = np.unique(assignments, return_counts=True)
                codebook[cluster_ids] = sums[cluster_ids] / cluster_sizes[:, None]
        return cls(codebooks)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of one-byte codeword indices."""
        return np.column_stack(
            list(map(_nearest_codewords, _split_subvectors(vectors), self.codebooks))
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray, dimensions: int) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return self.codebooks[np.arange(codes.shape[1]), codes].reshape(len(codes), -1)[
            :, :dimensions
        ]


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into a (subspace, vector, dimension) array, zero-padding the last subvector."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SUBVECTOR_DIMENSIONS)))
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBVECTOR_DIMENSIONS).swapaxes(0, 1),
        np.float32,
    )


def _nearest_codewords(values: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    scores = values @ codebook.T
    scores -= (codebook**2).sum(axis=1) / 2
    return scores.argmax(axis=1)
