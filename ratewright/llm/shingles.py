"""Build word shingle sets and bottom-k sketches, and compare them within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from ratewright.llm.batches import (
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and settings for the sketch prefilter.

    ``miss_chance`` bounds the prefilter's false negative probability for a pair whose Jaccard
    similarity is exactly ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie in (0, 100]"
            )
        if self.min_matches < 1:
            raise ValueError(
                "the sketch is too small for this similarity and chance of a miss"
            )

    @property
    def min_matches(self) -> int:
        """Minimum number of shared values in a full union sketch to trigger an exact comparison."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (
            math.comb(k, m) * p**m * (1 - p) ** (k - m) for m in range(k + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes; the first k form its sketch.

    A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    """
    words = split_lowercase_words(texts)
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded.indices.to_numpy()
    ]

    def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
        shingles = word_hashes
        for offset in range(1, width):
            shingles = splitmix64(shingles[:-1]) + word_hashes[offset:]
        return shingles.view(np.int64)

    all_shingles = hash_shingles(hashes, shingle_words)
    return [
        (
            sorted_distinct(all_shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else hash_shingles(hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.to_pylist())
    ]


class ShingleSetComparator:
    """Runs one-to-many comparisons over a bounded collection of non-empty shingle sets."""

    def __init__(self, sets: list[np.ndarray], config: SimilarityConfig) -> None:
        self._k = config.sketch_size
        self._min_matches = config.min_matches
        self._percent = config.percent
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._offsets = lengths_to_offsets(self._sizes)
        self._shingles, unique_shingles = pd.factorize(np.concatenate(sets))
        self._in_set = np.zeros(len(unique_shingles), bool)

        # Sketches store ranks instead of hashes; short ones are padded with an out-of-range rank.
        sketch_hashes = np.concatenate([shingles[: self._k] for shingles in sets])
        unique_hashes = sorted_distinct(sketch_hashes)
        self._filler = len(unique_hashes)
        self._sketches = np.full((len(sets), self._k), self._filler)
        self._sketches[np.arange(self._k) < self._sizes[:, None]] = (
            unique_hashes.searchsorted(sketch_hashes)
        )

    def similar(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in ``candidates`` that are near duplicates of set ``query_idx``."""
        prefiltered = candidates[self._estimate_suffices(query_idx, candidates)]
        return (
            prefiltered[self._jaccard_suffices(query_idx, prefiltered)]
            if len(prefiltered)
            else prefiltered
        )

    def _estimate_suffices(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter on estimated Jaccard: the fraction of the union's bottom k in both sets."""
        in_query = np.zeros(self._filler + 1, bool)
        in_query[self._sketches[query_idx, : self._sizes[query_idx]]] = True
        sketches = self._sketches[candidates]
        in_both = in_query[sketches]
        union_rank = np.cumsum(in_query)[sketches] + np.cumsum(~in_both, axis=1)
        n_matches = (in_both & (union_rank <= self._k)).sum(axis=1)
        union_sizes = np.minimum(
            self._sizes[query_idx] + self._sizes[candidates] - in_both.sum(axis=1),
            self._k,
        )
        return n_matches * self._k >= self._min_matches * union_sizes

    def _jaccard_suffices(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = self._shingles[
            self._offsets[query_idx] : self._offsets[query_idx + 1]
        ]
        sizes = self._sizes[candidates]
        self._in_set[query_shingles] = True
        in_query = self._in_set[
            self._shingles[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._in_set[query_shingles] = False
        intersection_sizes = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self._percent * (
            len(query_shingles) + sizes - intersection_sizes
        )
