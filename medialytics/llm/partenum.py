"""Word shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik 2006).

If two sets meet the Jaccard threshold, their symmetric difference is bounded by a *budget* derived from the
size of the smaller set. Set sizes are bucketed into bands. For each band, the shingle domain is partitioned into
groups, more than half as many as the band's largest budget, and each group into three parts. A signature is
the hash of a set's shingles in two parts of a group. At least two differences are needed to change all three
signatures of a group, so similar sets share a signature in the smaller set's band. There are no false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medialytics.llm.arrays import lengths_to_offsets, parent_indices, expand_ranges
from medialytics.llm.words import (
    deduplicate_per_group,
    hash_ngrams,
    splitmix64,
    split_words,
)

PARTS = 3
SUBSETS = tuple(combinations(range(PARTS), PARTS - 1))

_BAND_RATIO = Fraction(3, 2)
# Higher than the required 0.5 so that a set's most frequent signatures can be skipped.
_GROUPS_PER_DIFFERENCE = 0.6


class Probes(NamedTuple):
    """One entry per set and candidate size band: the set's own band and that of its smallest possible match."""

    sets: np.ndarray
    bands: np.ndarray
    budgets: np.ndarray
    groups: np.ndarray

    def needed(self) -> np.ndarray:
        """Return the minimum number of signatures that each set shares with any match in the probed band."""
        return 2 * self.groups - self.budgets


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of ``shingle_words``-word shingles with Jaccard similarity at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle hashes and their offsets. A text with too few words forms one shingle."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        lengths = np.bincount(words.owners)[words.owners]
        ngrams = [hash_ngrams(hashes, words.owners, range(self.shingle_words))]
        for length in np.unique(lengths[lengths < self.shingle_words]):
            ngrams.append(
                hash_ngrams(
                    hashes[lengths == length],
                    words.owners[lengths == length],
                    range(length),
                )
            )
        return deduplicate_per_group(*map(np.concatenate, zip(*ngrams)), len(texts))

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether the intersection and union sizes meet the Jaccard threshold, using exact arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def probes(self, sizes: np.ndarray) -> Probes:
        """Build probes for sets of the given sizes. Sets so small that only exact duplicates match get no probes."""
        set_indices = np.flatnonzero(self._budget(sizes))
        min_match_sizes = -(
            -sizes[set_indices] * self.threshold.numerator // self.threshold.denominator
        )
        own_bands = np.searchsorted(self._band_tops, sizes[set_indices])
        lower_bands = np.searchsorted(self._band_tops, min_match_sizes)
        set_indices = np.append(set_indices, set_indices[lower_bands < own_bands])
        bands = np.append(own_bands, lower_bands[lower_bands < own_bands])
        upper_bounds = self._band_tops[bands]
        group_counts = (
            np.ceil(self._budget(upper_bounds) * _GROUPS_PER_DIFFERENCE).astype(
                np.int64
            )
            + 1
        )
        return Probes(
            set_indices,
            bands,
            self._budget(np.minimum(sizes[set_indices], upper_bounds)),
            group_counts,
        )

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[Probes, np.ndarray, np.ndarray]:
        """Return the sets' probes, their signatures (one row per group) and the probe index of each row."""
        probes = self.probes(np.diff(offsets))
        sizes = np.diff(offsets)[probes.sets]
        group_offsets = lengths_to_offsets(probes.groups)
        members = shingles[expand_ranges(offsets[probes.sets], sizes)]
        part_indices = (members >> np.uint64(32)).view(np.int64) * np.repeat(
            probes.groups * PARTS, sizes
        ) >> 32
        part_hashes = np.zeros(group_offsets[-1] * PARTS, np.uint64)
        np.add.at(
            part_hashes,
            part_indices + np.repeat(group_offsets[:-1] * PARTS, sizes),
            members,
        )
        probe_indices = parent_indices(group_offsets)
        group_seeds = splitmix64(
            probes.bands[probe_indices] << 32
            | np.arange(len(probe_indices)) - group_offsets[probe_indices]
        )
        salts = splitmix64(
            group_seeds[:, None] + np.arange(len(SUBSETS), dtype=np.uint64)
        )
        return (
            probes,
            part_hashes.reshape(-1, PARTS)[:, SUBSETS].sum(axis=2) + salts,
            probe_indices,
        )

    def _budget(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Bands are wide enough that matches fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / self.threshold))
            )
        return np.array(upper_bounds)


def hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each set by summing its members' hashes."""
    return np.diff(np.append(np.uint64(0), np.cumsum(shingles))[offsets]).view(np.int64)
