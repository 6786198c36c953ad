"""Tokenization of full texts using a tokenizer file from the ``tokenizers`` library.

Token ids are packed into one binary value per text, four little-endian bytes each, which Spark can shuffle,
slice and checksum far more cheaply than an array.
"""

import hashlib
import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, normalizers

from medialytics.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    map_text_batches,
    iter_text_batches,
)

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 6 << 20

_CACHE_BYTES = 12 << 20

# Normalizers and split patterns known to give the same output when a text is split at the start of a whitespace run.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Matches words that the steps above never split.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class BroadcastTokenizer:
    """A tokenizer loaded from the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors need no local copy. Null text is treated as empty.
    No special tokens are added, but a special token that appears literally in a text is encoded as its id.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        definition = path.read_text(encoding="utf-8")
        self.version = (
            f"{path.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def ids(self, text: Column | str, eos_id: int) -> Column:
        """Return the token ids of each full text, followed by ``eos_id``."""
        return map_text_batches(
            lambda texts: to_binary_array(*self.encode(texts, eos_id)),
            "binary",
            text,
            BATCH_BYTES,
        )

    def count(self, text: Column | str) -> Column:
        """Return the token count of each full text, excluding the EOS token."""
        return map_text_batches(
            lambda texts: pa.array(np.diff(self.encoder().encode(texts)[1])),
            "long",
            text,
            BATCH_BYTES,
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts within a task, appending ``eos_id`` to each, and return the ids and offsets."""
        ids, offsets = self.encoder().encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def encoder(self) -> "WordEncoder":
        """Return this process's encoder, stored in the broadcast value so its word cache persists across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        return state["encoder"]


class WordEncoder:
    """Produces the same ids as the tokenizer, many times faster, by caching the encoding of each distinct word.

    A word includes its leading space. If tokenization may depend on context across word boundaries, each text is
    treated as a single word, as is any text that contains an added token. When the cache is full, it retains the
    earliest words, which tend to be frequent.
    """

    def __init__(self, definition: str, remembered_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        self._by_word = _is_word_splittable(config)
        self._spelling = _build_char_mapping(config)
        self._added_names = "|".join(
            re.escape(token["content"]) for token in config.get("added_tokens", [])
        )
        self._remembered_bytes = remembered_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        while self._words.nbytes > self._remembered_bytes:
            num_retained = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        data, text_offsets = from_binary_array(texts, "u1")
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        for text_index in np.flatnonzero(self._holds_added_token(texts)):
            is_boundary[text_offsets[text_index] : text_offsets[text_index + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        # Put cached words first so they keep their dictionary indices and new words are appended after them.
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries).view(pa.string())]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(
                    self._encode_new,
                    iter_text_batches(dict_array.dictionary[num_cached:]),
                ),
            ]
        )
        self._words = dict_array.dictionary
        ids, word_offsets = from_binary_array(
            self._ids.take(dict_array.indices[num_cached:]), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        if not self._added_names:
            return np.zeros(len(texts), bool)
        return pc.match_substring_regex(texts, self._added_names).to_numpy(
            zero_copy_only=False
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Plain Latin words need no pre-tokenization and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        is_plain = (
            pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._by_word
        )
        is_plain &= ~self._holds_added_token(words)
        encoded = [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if use_fast_path
                else encode(word, add_special_tokens=False).ids
            )
            for word, use_fast_path in zip(
                words.to_numpy(zero_copy_only=False), is_plain.tolist()
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            lengths_to_offsets(list(map(len, encoded))),
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions that are guaranteed to be word boundaries.

    These are at the start of a whitespace run, before a comma or period that follows a letter, and after a
    single line feed.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] > 0x7F))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte], _MULTIBYTE_SPACE_BYTES)] + 2
    ] = False
    is_letter = (data | 0x20) - ord("a") < 26
    # Mark both bytes of the letters from À to ÿ, excluding the symbols × and ÷ in that range.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7))
    is_letter[accented] = is_letter[accented + 1] = True
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_boundary


def _get_pipeline_steps(config: dict, component: str, steps_key: str) -> list[dict]:
    return (
        config[component].get(steps_key, [config[component]])
        if config.get(component)
        else []
    )


def _is_word_splittable(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and no step uses context across the start of a whitespace run."""
    *split_steps, last_step = _get_pipeline_steps(
        config, "pre_tokenizer", "pretokenizers"
    ) or [{}]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config, "normalizer", "normalizers")
        )
        and all(
            token["special"] and not token["normalized"]
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


def _build_char_mapping(config: dict) -> list[str]:
    """Build a translation table from the code points of plain words to a word-splittable tokenizer's model input."""
    lowercase = _LOWERCASE in _get_pipeline_steps(config, "normalizer", "normalizers")
    to_byte_level = normalizers.ByteLevel().normalize_str
    char_mapping = [
        to_byte_level(char.lower() if lowercase else char)
        for char in map(chr, range(256))
    ]
    if _WORD_SPLIT in _get_pipeline_steps(config, "pre_tokenizer", "pretokenizers"):
        char_mapping[ord(" ")] = ""
    return char_mapping
