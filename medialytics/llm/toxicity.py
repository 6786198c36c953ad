"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

All features are hashed into a fixed-size feature space, with no ranking or truncation. The model is trained with
FTRL-proximal (McMahan et al. 2013). L1 regularization leaves only a few hundred non-zero weights, so the model is
cheap to broadcast, and scoring is a single pass over the texts without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.llm.arrays import (
    to_binary_array,
    to_list_array,
    find,
    from_binary_array,
    from_list_array,
    parent_indices,
    map_text_batches,
)
from medialytics.llm.labelled import collect_examples, sample_training_documents
from medialytics.llm.words import (
    deduplicate_per_group,
    hash_ngrams,
    split_words,
    hash_strings,
)

# Relative word positions per feature type: unigrams, bigrams, trigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# Word prefixes of these lengths are also features, so the model generalizes to word forms unseen in training.
STEM_LENGTHS = (5, 7)
# Weights are sparse, so the hash space can be large enough that even a book-length text collides with none of them.
HASH_BITS = 40

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)), np.uint8
)
_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„–—…"
_INTERCEPT_VALUE = 0.3
_FILTER_MASK = (1 << 22) - 1


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters.

    ``alpha`` and ``beta`` control the per-feature learning rate; ``l1`` and ``l2`` are the regularization
    strengths. A feature is used in training only if it occurs in at least ``min_support`` toxic examples.
    The training set is capped at ``max_docs`` labelled documents and ``max_bytes`` of text in total.
    """

    alpha: float = 10.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 1e-4
    epochs: int = 5
    min_support: int = 2
    max_docs: int = 10_000
    max_bytes: int = 40 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic. Null or empty text gets the intercept-only score.

        Each feature counts once regardless of text length, so surrounding clean text does not dilute an insult.
        """
        model_broadcast = spark.sparkContext.broadcast(vars(self))

        def predict_proba(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(**model_broadcast.value)
            feature_indices, offsets = _present(texts, model.features)
            margins = (
                np.bincount(
                    parent_indices(offsets), model.weights[feature_indices], len(texts)
                )
                + model.intercept
            )
            return pa.array(_sigmoid(margins))

        return map_text_batches(predict_proba, "double", text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``, using only their text.

    Sampling, feature selection and feature extraction run in Spark. Only the weight updates, which are
    sequential, run on the driver. With no training examples (e.g. empty input), every text scores 0.
    """
    sample = sample_training_documents(
        documents, labels, label, settings.max_docs, settings.max_bytes
    )
    toxic_docs = sample.filter(F.col("label") == 1)
    feature_hashes = _find_frequent_features(toxic_docs, settings.min_support)
    features_broadcast = documents.sparkSession.sparkContext.broadcast(feature_hashes)
    features_col = map_text_batches(
        lambda texts: to_list_array(*_present(texts, features_broadcast.value)),
        "array<int>",
        "text",
    )
    model = _train_model(
        feature_hashes, *collect_examples(sample, features_col), settings
    )
    pa.default_memory_pool().release_unused()
    return model


def _train_model(
    feature_hashes: np.ndarray,
    feature_lists: pa.Array,
    targets: np.ndarray,
    settings: FtrlSettings,
) -> ToxicityModel:
    if not len(targets):
        return ToxicityModel(feature_hashes, np.zeros(0), -np.inf)
    feature_indices, offsets = from_list_array(feature_lists)
    values = np.append(
        _compute_feature_values(feature_indices, offsets, targets, len(feature_hashes)),
        _INTERCEPT_VALUE,
    )
    examples = [
        np.append(indices[values[indices] > 0], len(feature_hashes))
        for indices in np.split(feature_indices, offsets[1:-1])
    ]
    weights = fit_ftrl_proximal(examples, targets, values, settings) * values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        feature_hashes[nonzero_indices], weights[nonzero_indices], weights[-1]
    )


def fit_ftrl_proximal(
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    values: np.ndarray,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit logistic regression weights. Each example lists its active features; feature ``i`` has ``values[i]``."""
    weights, linear_terms, gradient_norms = np.zeros((3, len(values)))
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for example_index in rng.permutation(len(examples)):
            active = examples[example_index]
            gradient = (
                _sigmoid(weights[active] @ values[active]) - targets[example_index]
            ) * values[active]
            new_norms = np.hypot(gradient_norms[active], gradient)
            new_linear = (
                linear_terms[active]
                + gradient
                - (new_norms - gradient_norms[active])
                / settings.alpha
                * weights[active]
            )
            linear_terms[active], gradient_norms[active] = new_linear, new_norms
            soft_thresholded = new_linear - new_linear.clip(-settings.l1, settings.l1)
            weights[active] = -soft_thresholded / (
                (settings.beta + new_norms) / settings.alpha + settings.l2
            )
    return weights


def _compute_feature_values(
    feature_indices: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return the squared distance from the overall toxic rate to the 95% Wilson interval of each feature's rate.

    With binary feature values, the hundreds of incidental features in a toxic text would absorb the weight before
    the few informative ones had been seen often enough.
    """
    doc_counts = np.bincount(feature_indices, minlength=num_features)
    toxic_counts = np.bincount(
        feature_indices[np.repeat(targets == 1, np.diff(offsets))],
        minlength=num_features,
    )
    centre = (toxic_counts + 2) / (doc_counts + 4)
    half_width = (
        2
        * np.sqrt(toxic_counts * (doc_counts - toxic_counts) / doc_counts + 1)
        / (doc_counts + 4)
    )
    return np.maximum(np.abs(centre - targets.mean()) - half_width, 0) ** 2


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram, skip-gram and stem hashes with their text indices, ignoring case and punctuation."""
    data, offsets = from_binary_array(texts, "u1")
    words = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    vocabulary = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _TYPOGRAPHIC_MARKS)
    hashes = hash_strings(vocabulary)[words.codes]
    for ngram_offsets in NGRAM_OFFSETS:
        yield hash_ngrams(hashes, words.owners, ngram_offsets)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.codes]
    for stem_length in STEM_LENGTHS:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, stem_length))
        is_long_enough = word_lengths >= stem_length
        yield stem_hashes[words.codes[is_long_enough]], words.owners[is_long_enough]


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the batch's hashes truncated to ``HASH_BITS`` and the text index of each."""
    return (
        (hashes.view(np.int64) & (1 << HASH_BITS) - 1, text_indices)
        for hashes, text_indices in _extract_features(texts)
    )


def _find_frequent_features(sample: DataFrame, min_support: int) -> np.ndarray:
    """Return the sorted hashes of features that occur in at least ``min_support`` texts of the bounded sample."""

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            *deduplicate_per_group(
                *map(np.concatenate, zip(*_hash_features(texts))), len(texts)
            )
        )

    features = sample.select(
        F.explode(
            map_text_batches(extract_distinct_features, "array<long>", "text")
        ).alias("coordinate")
    )
    frequent_features = (
        features.groupBy("coordinate").count().filter(F.col("count") >= min_support)
    )
    return np.sort(
        frequent_features.select("coordinate").toArrow()["coordinate"].to_numpy()
    )


def _present(
    texts: pa.Array, feature_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``feature_hashes`` of the features present in each text, and the per-text offsets."""
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[feature_hashes & _FILTER_MASK] = True
    feature_indices, matched_text_indices = [], []
    for hashes, text_indices in _hash_features(texts):
        candidates = np.flatnonzero(prefilter[hashes & _FILTER_MASK])
        is_match, positions = find(feature_hashes, hashes[candidates])
        feature_indices.append(positions.astype(np.int32))
        matched_text_indices.append(text_indices[candidates[is_match]])
    return deduplicate_per_group(
        np.concatenate(feature_indices),
        np.concatenate(matched_text_indices),
        len(texts),
    )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
