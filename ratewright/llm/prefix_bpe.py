"""Count the byte-pair encoding (BPE) tokens of every prefix of a word by dynamic programming.

Until a merge crosses a position, the bytes before it merge as if the word ended there. The last
token of a prefix can therefore be derived from the last tokens of shorter prefixes: it starts as
the final byte and merges with its left neighbour whenever that merge ranks ahead of the one that
would otherwise consume the neighbour. The count is one more than that of the prefix preceding this
token.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

# Token IDs are assigned in order of creation: bytes, word-final bytes, and then merges.
_WORD_END_OFFSET = 256
_FIRST_MERGE_ID = 512
_NO_TOKEN = -1

# NumPy vectorizes across words; once only the few longest remain, plain Python is faster.
_SMALL_BATCH_WORDS = 32


class BpeMerges:
    """Ranked merges of a byte-level BPE vocabulary with the end-of-word marker ``suffix``."""

    def __init__(self, merges: Sequence[Sequence[str]], suffix: str) -> None:
        alphabet = _byte_level_alphabet()
        vocab = [
            *alphabet,
            *(char + suffix for char in alphabet),
            *map("".join, merges),
        ]
        token_to_id = {token: token_id for token_id, token in enumerate(vocab)}
        merge_pairs = np.array(
            [[token_to_id[left], token_to_id[right]] for left, right in merges]
        ).reshape(-1, 2)
        self._size = len(vocab)
        uses_earlier_tokens = merge_pairs.max(axis=1) < np.arange(
            _FIRST_MERGE_ID, self._size
        )
        if len(token_to_id) < self._size or not uses_earlier_tokens.all():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._pairs = pd.Index(merge_pairs[:, 0] * self._size + merge_pairs[:, 1])
        self._right = np.concatenate(
            [np.full(_FIRST_MERGE_ID, _NO_TOKEN), merge_pairs[:, 1]]
        )
        lengths = [1] * _FIRST_MERGE_ID
        for left, right in merge_pairs.tolist():
            lengths.append(lengths[left] + lengths[right])
        self._length = np.array(lengths)

    def prefix_counts(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return, for each byte of each word ``data[start:end]``, the count if it ended there."""
        last_tokens, mid_word_counts, word_end_counts = (
            np.zeros(len(data), np.int32) for _ in range(3)
        )
        prefix_ids = np.zeros(len(starts), np.int64)
        depth = 0
        while len(starts) > _SMALL_BATCH_WORDS:
            pos = starts + depth
            depth += 1
            # Deduplicate shared prefixes so that each is computed at only one of its positions.
            prefix_ids, unique_prefixes = pd.factorize(prefix_ids * 256 + data[pos])
            unique_pos = np.empty(len(unique_prefixes), np.int64)
            unique_pos[prefix_ids] = pos
            for counts, id_offset in (
                (word_end_counts, _WORD_END_OFFSET),
                (mid_word_counts, 0),
            ):
                token = self._last_tokens(
                    unique_prefixes % 256 + id_offset, unique_pos, depth, last_tokens
                )
                length = self._length[token]
                counts[pos] = np.where(
                    length < depth, mid_word_counts[unique_pos - length] + 1, 1
                )[prefix_ids]
            last_tokens[pos] = token[prefix_ids]
            has_more = pos + 1 < ends
            starts = starts[has_more]
            ends = ends[has_more]
            prefix_ids = prefix_ids[has_more]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            for pos in range(start + depth, end):
                for counts, id_offset in (
                    (word_end_counts, _WORD_END_OFFSET),
                    (mid_word_counts, 0),
                ):
                    token, prev_pos = self._last_token(
                        data.item(pos) + id_offset, pos, start, last_tokens
                    )
                    counts[pos] = (
                        mid_word_counts.item(prev_pos) + 1 if prev_pos >= start else 1
                    )
                last_tokens[pos] = token
        return word_end_counts

    def _last_tokens(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        depth: int,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        """Return the last token of each ``depth``-byte prefix, given final bytes in ``tokens``."""
        active = np.arange(len(tokens))
        while len(active := active[self._length[tokens[active]] < depth]):
            right = tokens[active]
            best_merge = right.copy()
            left = last_tokens[positions[active] - self._length[right]].astype(np.int64)
            rows = np.arange(len(active))
            rank_limit = np.full(len(active), self._size)
            # Try the left neighbour and its successive right children; keep the earliest merge.
            while len(rows):
                merge_id = (
                    self._pairs.get_indexer(left * self._size + right[rows])
                    + _FIRST_MERGE_ID
                )
                can_merge = (merge_id >= _FIRST_MERGE_ID) & (merge_id < rank_limit)
                best_merge[rows[can_merge]] = merge_id[can_merge]
                has_children = left >= _FIRST_MERGE_ID
                rows = rows[has_children]
                rank_limit = left[has_children]
                left = self._right[rank_limit]
            tokens[active] = best_merge
            active = active[best_merge != right]
        return tokens

    def _last_token(
        self, token: int, pos: int, start: int, last_tokens: np.ndarray
    ) -> tuple[int, int]:
        """Return the last token of a single prefix and the position just before that token."""
        while (prev_pos := pos - self._length.item(token)) >= start:
            best_merge = token
            left = last_tokens.item(prev_pos)
            rank_limit = self._size
            while left != _NO_TOKEN:
                if (pair_key := left * self._size + token) in self._pairs:
                    merge_id = self._pairs.get_loc(pair_key) + _FIRST_MERGE_ID
                    best_merge = merge_id if merge_id < rank_limit else best_merge
                left, rank_limit = self._right.item(left), left
            if best_merge == token:
                break
            token = best_merge
        return token, prev_pos


def _byte_level_alphabet() -> list[str]:
    """Return the characters that represent bytes 0 to 255 in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]
