"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

The features are words and word shapes, which capture all-caps text, markup and repeated words regardless of
language. All terms are counted using feature hashing. Latent semantic analysis (Deerwester et al.
1990), fitted on the labelled sample, reduces the counts to a low-dimensional vector. The labelled vectors are
broadcast, so scoring takes one pass over the texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from medialytics.llm.arrays import to_binary_array, from_binary_array, map_text_batches
from medialytics.llm.labelled import collect_examples, sample_training_documents
from medialytics.llm.words import hash_ngrams, split_words, hash_strings

# Hash bucket counts for words, shapes and shape bigrams. Separate ranges stop rare words from masking shape features.
FEATURE_WIDTHS = (512, 256, 256)

# Replacements that collapse character runs into a word shape: "Hello," becomes "Aa," and "WIN!!" becomes "A!!".
_WORD_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)
_BLOCK_ROWS = 256
_MIN_RELEVANCE = 0.05
# Tolerance for floating-point error when comparing cosine similarities.
_EPSILON = 1e-9


@dataclass(frozen=True)
class KnnSettings:
    """k-NN settings: the number of voting ``neighbours`` and of latent ``dimensions``.

    The training sample is limited to ``max_docs`` labelled documents and ``max_bytes`` of text in total, which bounds
    the broadcast at ``(max_docs + sum(FEATURE_WIDTHS)) * dimensions`` values.
    """

    neighbours: int = 9
    dimensions: int = 48
    max_docs: int = 5_000
    max_bytes: int = 24 << 20


@dataclass(frozen=True)
class QualityModel:
    """The projection from term counts to the latent space, with the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Score each full text as the cosine-weighted fraction of positive labels among its nearest neighbours.

        All examples tied with the k-th neighbour are included. Null, empty or blank text scores 0. Any other text
        with no similar example gets the overall positive rate. Without training examples, every text scores 0.5.
        """
        model_broadcast = spark.sparkContext.broadcast(vars(self))

        def score_batch(texts: pa.Array) -> pa.Array:
            model = QualityModel(**model_broadcast.value)
            return pa.array(model.vote(model.embed(texts)))

        return map_text_batches(score_batch, "double", text)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit-length latent vector, or a zero vector if it has no words."""
        return _normalize_rows(np.sqrt(_count_terms(texts)) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score latent vectors in blocks, using exact cosine similarity to every training example."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = vectors.any(axis=1) * self.labels.mean()
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k)[:, [-k]]
            rows, examples = np.nonzero(
                similarities >= np.maximum(kth_similarity - _EPSILON, _EPSILON)
            )
            weights = similarities[rows, examples]
            matched_rows = np.unique(rows)
            positive = np.bincount(rows, weights * self.labels[examples])
            total = np.bincount(rows, weights)
            scores[start + matched_rows] = positive[matched_rows] / total[matched_rows]
        return scores


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: KnnSettings = KnnSettings(),
) -> QualityModel:
    """Fit a quality model on the documents labelled 0 or 1 in ``labels``, using only their text as features."""
    sample = sample_training_documents(
        documents, labels, label, settings.max_docs, settings.max_bytes
    )

    def encode_term_counts(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            _count_terms(texts).astype(np.int32).ravel(),
            np.arange(len(texts) + 1) * sum(FEATURE_WIDTHS),
        )

    rows, targets = collect_examples(
        sample, map_text_batches(encode_term_counts, "binary", "text")
    )
    counts = from_binary_array(rows, np.int32)[0].reshape(
        len(targets), sum(FEATURE_WIDTHS)
    )
    idf = 1 + np.log(
        max(len(targets), 1) / np.count_nonzero(counts, axis=0).clip(min=1)
    )
    term_weights = idf * (
        _MIN_RELEVANCE
        + _term_relevance(_normalize_rows(np.sqrt(counts) * idf), targets)
    )
    features = _normalize_rows(np.sqrt(counts) * term_weights)
    basis = np.linalg.eigh(features.T @ features).eigenvectors[:, ::-1][
        :, : min(settings.dimensions, len(targets))
    ]
    return QualityModel(
        basis * term_weights[:, None],
        _normalize_rows(features @ basis),
        targets,
        settings.neighbours,
    )


def _term_relevance(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each term's absolute correlation with the label.

    Weighting by it keeps language and boilerplate from dominating neighbour selection.
    """
    columns = np.column_stack([features, targets]).T
    centred = _normalize_rows(
        columns - columns.sum(axis=1, keepdims=True) / max(len(targets), 1)
    )
    return np.abs(centred[:-1] @ centred[-1])


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed lowercase words, word shapes and shape bigrams. A consecutive repeat gets a different shape hash."""
    words = split_words(texts)
    yield hash_strings(pc.utf8_lower(words.vocabulary))[words.codes], words.owners
    shapes = words.vocabulary
    for pattern, symbol in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_hashes = hash_strings(shapes)[words.codes]
    shape_hashes[1:] += (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    yield hash_ngrams(shape_hashes, words.owners, (0,))
    yield hash_ngrams(shape_hashes, words.owners, (0, 1))


def _count_terms(texts: pa.Array) -> np.ndarray:
    count_matrices = []
    for (hashes, text_indices), width in zip(_terms(texts), FEATURE_WIDTHS):
        flat_indices = text_indices * width + hashes.view(np.int64) % width
        count_matrices.append(
            np.bincount(flat_indices, minlength=len(texts) * width).reshape(
                len(texts), width
            )
        )
    return np.hstack(count_matrices)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > _EPSILON, norms, np.inf)
