"""Word tokenization for batches of texts, and 64-bit hashing of tokens and n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Token ``i`` is ``vocabulary[codes[i]]``, from the text at index ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each token, in input order."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text id of each n-gram with the given token ``offsets`` that fits within a single text.

    Offsets ``(0, 1, 2)`` produce trigrams, and ``(0, 2)`` produce skip-bigrams with a one-token gap.
    """
    num_windows = max(len(hashes) - offsets[-1], 0)
    ngram_hashes = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        ngram_hashes = splitmix64(
            ngram_hashes + hashes[offset : offset + num_windows] + np.uint64(offset)
        )
    in_same_text = text_ids[:num_windows] == text_ids[offsets[-1] :]
    return ngram_hashes[in_same_text], text_ids[:num_windows][in_same_text]


def deduplicate_per_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's sorted, distinct values as one flat array, along with the group offsets into it."""
    order = np.argsort(group_ids, kind="stable")
    values = values[order]
    group_ids = group_ids[order]
    for group_values in np.split(
        values, np.searchsorted(group_ids, np.arange(1, num_groups))
    ):
        group_values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (group_ids[1:] != group_ids[:-1])
    return values[is_first], np.searchsorted(
        group_ids[is_first], np.arange(num_groups + 1)
    )
