"""Locally consistent parsing: split texts into nested phrases by deterministic coin tossing.

Each level first collapses every run of equal symbols into one symbol. Coin tossing (Cole and
Vishkin, 1986) then assigns each symbol one of six labels, distinct from its neighbours', and a
phrase starts at each local maximum of the labels. Each phrase is hashed, and the hashes become the
next level's symbols. A boundary depends only on a few nearby symbols, so equal substrings get the
same interior phrases at any offset (Mehlhorn, Sundar and Uhrig, 1997).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratewright.llm.batches import decode_code_points, splitmix64

# Each round maps b-bit labels to values below 2b, shrinking the range from 2^64 to 128, 14, 8 and 6.
_COIN_TOSSING_ROUNDS = 4


@dataclass(frozen=True)
class ParseLevel:
    """The phrases of a batch of texts at one parse level, in order.

    ``name`` is the phrase hash and ``start`` is the code point offset into the concatenated texts.
    """

    name: np.ndarray
    start: np.ndarray
    opens_text: np.ndarray

    def __getitem__(self, index: np.ndarray) -> ParseLevel:
        return ParseLevel(self.name[index], self.start[index], self.opens_text[index])

    @property
    def closes_text(self) -> np.ndarray:
        return np.roll(self.opens_text, -1)


def parse_phrases(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (text index, start, end, hash) arrays for the phrases of each level, from level 1 up.

    A text is parsed until a single root phrase covers it. An empty text has no phrases.
    """
    code_points, offsets = decode_code_points(texts)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    level = ParseLevel(
        code_points.astype(np.uint64),
        np.arange(len(code_points), dtype=np.int32),
        is_text_start[:-1],
    )
    while len(level.name):
        level = _group_into_phrases(_collapse_runs(level))
        text_starts = level.start[level.opens_text]
        text_idx = (offsets.searchsorted(text_starts, "right") - 1)[
            np.cumsum(level.opens_text) - 1
        ]
        end = np.where(
            level.closes_text, offsets[text_idx + 1], np.roll(level.start, -1)
        )
        yield text_idx, level.start - offsets[text_idx], end - offsets[
            text_idx
        ], level.name
        is_root = level.opens_text & level.closes_text
        if is_root.any():
            level = level[~is_root]


def hash_runs(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each run of two or more equal symbols into a single replacement symbol."""
    return splitmix64(~splitmix64(symbols) + lengths.astype(np.uint64))


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    run_starts = np.flatnonzero(
        (level.name != np.roll(level.name, 1)) | level.opens_text
    )
    lengths = np.diff(run_starts, append=len(level.name))
    runs = np.flatnonzero(lengths > 1)
    collapsed = level[run_starts]
    collapsed.name[runs] = hash_runs(collapsed.name[runs], lengths[runs])
    return collapsed


def _group_into_phrases(level: ParseLevel) -> ParseLevel:
    labels = level.name
    text_starts = np.flatnonzero(level.opens_text)
    for _ in range(_COIN_TOSSING_ROUNDS):
        labels = _coin_tossing_round(labels, text_starts)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Never split off a single symbol at either end of a text, so each level at least halves its length.
    is_interior = ~np.roll(level.opens_text, 1) & ~level.closes_text
    phrase_starts = np.flatnonzero(is_local_max & is_interior | level.opens_text)
    lengths = np.diff(phrase_starts, append=len(level.name))
    hashes = splitmix64(level.name[phrase_starts])
    pending, offset = np.flatnonzero(lengths > 1), 1
    while len(pending):
        hashes[pending] = splitmix64(
            hashes[pending] + level.name[phrase_starts[pending] + offset]
        )
        offset += 1
        pending = pending[lengths[pending] > offset]
    return ParseLevel(
        hashes, level.start[phrase_starts], level.opens_text[phrase_starts]
    )


def _coin_tossing_round(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol as 2 * i + bit i, where i is the lowest bit differing from its left neighbour."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
