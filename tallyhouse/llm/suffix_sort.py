"""Blockwise suffix sorting of a single text shard using a difference cover.

Implements Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
A sample of the suffixes is ranked in advance, chosen so that any two suffixes both reach sampled
positions at a common offset of less than ``PERIOD`` bytes. Suffixes are then sorted one bucket at
a time, and ties on the first ``PERIOD`` bytes are broken by a single comparison of sample ranks.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 64
# Every residue modulo PERIOD is the difference of two elements of this set.
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
WORD_BYTES = 8

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_REACHES_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that shifts both into the cover.
_STEPS_TO_COVER = (_REACHES_COVER[:, None] & _REACHES_COVER[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of a byte array with only the text, sample ranks and one bucket in memory."""

    def __init__(self, text: np.ndarray):
        num_periods = len(text) // PERIOD + 2
        padded = np.zeros((num_periods + 1) * PERIOD, np.uint8)
        padded[: len(text)] = text
        # Sliding-window views of the 64-bit word and the PERIOD-byte prefix at each position.
        self._words = np.ndarray(
            num_periods * PERIOD, f">u{WORD_BYTES}", padded, strides=1
        )
        self._heads = np.ndarray(num_periods * PERIOD, f"S{PERIOD}", padded, strides=1)
        self._sample_ranks = self._rank(
            (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in buckets of about ``bucket_size``.

        Buckets are yielded in order. Suffixes with the same first 64-bit word share a bucket.
        """
        stride = max(1, bucket_size // 64)
        step = bucket_size // stride
        splitters = np.unique(
            np.sort(self._first_words(suffixes[::stride]))[step::step]
        )
        bucket_ids = np.searchsorted(splitters, self._first_words(suffixes)).astype(
            np.int32
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            bucket = suffixes[bucket_ids == bucket_id]
            order, is_group_start = self._sort_by_head(bucket)
            yield self._break_ties(bucket[order], is_group_start)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes are equal.

        ``length`` must be at least ``WORD_BYTES``.
        """
        matches = np.arange(len(left))
        for offset in (length - WORD_BYTES, *range(0, length - WORD_BYTES, WORD_BYTES)):
            left_positions = left[matches] + offset
            right_positions = right[matches] + offset
            matches = matches[
                self._words[left_positions] == self._words[right_positions]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[matches] = True
        return is_match

    def _first_words(self, suffixes: np.ndarray) -> np.ndarray:
        return self._words[suffixes].astype(np.uint64)

    def _sort_by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by ``PERIOD``-byte prefix and a mask of prefix group starts."""
        words = self._first_words(suffixes)
        order = np.argsort(words)
        is_group_start = _group_start_mask(words[order])
        tied = _find_tied_positions(is_group_start)
        prefixes = self._heads[suffixes[order[tied]]]
        _refine_groups(order, is_group_start, tied, prefixes)
        return order, is_group_start

    def _rank(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. It is periodic, so no other ranks are needed."""
        order, is_group_start = self._sort_by_head(sample)
        size, offset = len(sample), len(DIFFERENCE_COVER)
        ranks = np.empty(size, np.int64)
        ranks[order] = np.maximum.accumulate(
            np.where(is_group_start, np.arange(size), 0)
        )
        tied = _find_tied_positions(is_group_start)
        while len(tied):
            indices = order[tied]
            next_indices = indices + offset
            # Suffixes that end before the offset sort first, shortest to longest.
            next_ranks = np.where(
                next_indices < size,
                size + ranks.take(next_indices, mode="clip"),
                size - 1 - indices,
            )
            _refine_groups(
                order, is_group_start, tied, ranks[indices] * 2 * size + next_ranks
            )
            ranks[order[tied]] = np.maximum.accumulate(
                np.where(is_group_start[tied], tied, 0)
            )
            tied = tied[_find_tied_positions(is_group_start[tied])]
            offset = 2 * offset
        return ranks

    def _break_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Sort all equal-prefix groups with a vectorised quicksort that compares sample ranks."""
        tied = _find_tied_positions(is_group_start)
        while len(tied):
            group_ids = np.cumsum(is_group_start[tied]) - 1
            midpoints = (
                np.flatnonzero(is_group_start[tied]) + np.bincount(group_ids) // 2
            )
            tied_suffixes = suffixes[tied]
            pivots = tied_suffixes[midpoints][group_ids]
            steps = _STEPS_TO_COVER[tied_suffixes % PERIOD, pivots % PERIOD]
            comparison = np.sign(
                self._rank_at(tied_suffixes + steps) - self._rank_at(pivots + steps)
            )
            _refine_groups(suffixes, is_group_start, tied, 3 * group_ids + comparison)
            tied = tied[_find_tied_positions(is_group_start[tied])]
        return suffixes

    def _rank_at(self, sample_positions: np.ndarray) -> np.ndarray:
        period, remainder = np.divmod(sample_positions, PERIOD)
        return self._sample_ranks[
            period * len(DIFFERENCE_COVER) + _COVER_INDEX[remainder]
        ]


def _group_start_mask(keys: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    return is_group_start


def _find_tied_positions(is_group_start: np.ndarray) -> np.ndarray:
    """Return the positions that belong to a group of two or more items."""
    return np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))


def _refine_groups(
    items: np.ndarray,
    is_group_start: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort the items at ``positions`` by ``keys`` in place and split groups where keys differ.

    The keys must preserve the order and boundaries of the existing groups.
    """
    order = np.argsort(keys, kind="stable")
    items[positions] = items[positions][order]
    is_group_start[positions] = _group_start_mask(keys[order])
