"""Maximum-entropy next-word model with feature hashing and a hierarchical softmax.

Words are grouped by frequency into a tree of classes with branching factor ``BRANCHES`` (Goodman,
2001; Mikolov et al., 2011). A word's probability is the product of one small softmax per class on
its path from the root. Each context feature is hashed together with the class to select a row of
weights, one per branch, so the model size is fixed in advance.
"""

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges

_BRANCH_BITS = 4
BRANCHES = 2**_BRANCH_BITS
# Distances to the context words of each feature: bigram, trigram and skip bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 4096
# Batches are processed in chunks of this many softmaxes so that they fit in the CPU cache.
_PART_SOFTMAXES = 4096
_CACHE_LINE_BYTES = 64
_LISTED_IDS = 2**18
_INITIAL_SQUARED_GRADIENTS = 8.0
# A right shift large enough to zero out a word's offset within its block.
_ABOVE_BLOCK = 63
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordClasses:
    """Softmax tree. ``edges`` delimits each block's path in ``classes`` and ``branches``.

    A block is a group of equal-frequency words whose size is a power of ``BRANCHES`` and whose
    first id is in ``starts``. The digits of a word's offset within its block, extracted with
    ``shifts``, select its final branches. Each word thus has a unique path, although paths are
    stored only per block.

    ``priors`` holds the log prior of each branch in each class, so a zero-weight model predicts
    each word's relative frequency. Its last row is shared by all classes within blocks.
    """

    starts: np.ndarray
    edges: np.ndarray
    classes: np.ndarray
    branches: np.ndarray
    shifts: np.ndarray
    priors: np.ndarray

    @classmethod
    def by_frequency(cls, counts: np.ndarray, sizes: np.ndarray) -> "WordClasses":
        """Build a Huffman tree over the blocks, so that frequent words need fewer softmaxes."""
        blocks = [
            (count * BRANCHES**depth, depth)
            for count, size in zip(counts.tolist(), sizes.tolist())
            for depth, digit in enumerate(reversed(np.base_repr(size, BRANCHES)))
            for _ in range(int(digit, BRANCHES))
        ]
        paths = [[] for _ in blocks]
        heap = [(mass, block, [block]) for block, (mass, _) in enumerate(blocks)]
        heapq.heapify(heap)
        priors, num_children = [], (len(blocks) - 2) % (BRANCHES - 1) + 2
        while len(heap) > 1:
            masses, _, children = zip(
                *(heapq.heappop(heap) for _ in range(num_children))
            )
            branch_probs = np.array(masses) / sum(masses)
            for branch, child_blocks in enumerate(children):
                for block in child_blocks:
                    paths[block].append((len(priors), branch, _ABOVE_BLOCK))
            priors.append(
                [*np.log(branch_probs), *[-np.inf] * (BRANCHES - num_children)]
            )
            heapq.heappush(heap, (sum(masses), -len(priors), sum(children, [])))
            num_children = BRANCHES
        inner_class_ids = itertools.count(len(priors))
        for path, (_, depth) in zip(paths, blocks):
            path += [
                (next(inner_class_ids), 0, level * _BRANCH_BITS)
                for level in range(depth)
            ]
        priors.append([-np.log(BRANCHES)] * BRANCHES)
        starts = lengths_to_offsets([BRANCHES**depth for _, depth in blocks])
        steps = np.array([step for path in paths for step in path], np.int32).T.copy()
        return cls(
            starts,
            lengths_to_offsets(list(map(len, paths))),
            *steps,
            np.float32(priors)
        )

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's path length and the concatenated classes and branches of all paths."""
        blocks = self.blocks_of(ids)
        path_offsets = self.edges.take(blocks)
        depths = self.edges[1:].take(blocks) - path_offsets
        steps = concat_ranges(path_offsets, depths)
        digits = np.repeat(ids - self.starts.take(blocks), depths) >> self.shifts.take(
            steps
        )
        classes = self.classes.take(steps) + (digits >> _BRANCH_BITS << 32)
        return depths, classes, self.branches.take(steps) + (digits & (BRANCHES - 1))

    def blocks_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's block, by lookup table for frequent words and binary search otherwise."""
        blocks = self._listed.take(ids, mode="clip")
        rare_positions = np.flatnonzero(ids >= _LISTED_IDS)
        blocks[rare_positions] = (
            np.searchsorted(self.starts, ids[rare_positions], "right") - 1
        )
        return blocks

    @cached_property
    def _listed(self) -> np.ndarray:
        return np.int32(
            np.searchsorted(self.starts, np.arange(_LISTED_IDS), "right") - 1
        )


class _Batch(NamedTuple):
    """One entry per softmax: its text index, class, target branch and weight row per feature."""

    texts: np.ndarray
    classes: np.ndarray
    branches: np.ndarray
    rows: np.ndarray

    def parts(self) -> list["_Batch"]:
        starts = range(0, len(self.texts), _PART_SOFTMAXES)
        return [
            _Batch(*(field[..., start : start + _PART_SOFTMAXES] for field in self))
            for start in starts
        ]

    def truths(self) -> np.ndarray:
        """Return the indices of the target branches in the flattened softmax outputs."""
        return np.arange(0, len(self.branches) * BRANCHES, BRANCHES) + self.branches


@dataclass(frozen=True)
class MaxEnt:
    """Language model over texts passed as concatenated word ``ids`` delimited by ``offsets``."""

    classes: WordClasses
    weights: np.ndarray

    @classmethod
    def of_counts(
        cls, counts: np.ndarray, hash_bits: int, sizes: np.ndarray | int = 1
    ) -> "MaxEnt":
        """Create a zero-weight model. Each count applies to the next ``sizes`` word ids."""
        classes = WordClasses.by_frequency(counts, np.broadcast_to(sizes, counts.shape))
        return cls(classes, np.zeros((2**hash_bits, BRANCHES), np.float32))

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text."""
        log_probs = np.zeros(len(offsets) - 1)
        for batch in self._batches(ids, offsets):
            for chunk in batch.parts():
                exp_logits = self._odds(self._aligned_weights, chunk)
                target_probs = exp_logits.take(chunk.truths()) / np.einsum(
                    "ij->i", exp_logits
                )
                np.add.at(
                    log_probs, chunk.texts, np.log10(target_probs, dtype=np.float64)
                )
        return log_probs

    def descend(
        self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one epoch of mini-batch AdaGrad over the texts and return the weight delta."""
        weights = _aligned_copy(self.weights)
        squared_grad_sums = np.full(
            len(weights), _INITIAL_SQUARED_GRADIENTS, np.float32
        )
        for batch in self._batches(ids, offsets):
            chunks = batch.parts()
            grads = [self._errors(weights, chunk) for chunk in chunks]
            squared_norms = np.concatenate(
                [np.einsum("ij,ij->i", grad, grad) for grad in grads]
            )
            for feature, feature_rows in enumerate(batch.rows):
                np.add.at(squared_grad_sums, feature_rows, squared_norms)
                for chunk, grad in zip(chunks, grads):
                    rows = chunk.rows[feature]
                    step_sizes = -learning_rate / np.sqrt(squared_grad_sums.take(rows))
                    _scatter_add_rows(weights, rows, grad * step_sizes[:, None])
        weights -= self.weights
        return weights

    @cached_property
    def _aligned_weights(self) -> np.ndarray:
        return _aligned_copy(self.weights)

    def _errors(self, weights: np.ndarray, batch: _Batch) -> np.ndarray:
        grads = self._odds(weights, batch)
        grads /= np.einsum("ij->i", grads)[:, None]
        grads.reshape(-1)[batch.truths()] -= 1
        return grads

    def _odds(self, weights: np.ndarray, batch: _Batch) -> np.ndarray:
        logits = weights.take(batch.rows[0], axis=0)
        for rows in batch.rows[1:]:
            logits += weights.take(rows, axis=0)
        np.clip(logits, -25, 25, out=logits)
        logits += self.classes.priors.take(batch.classes, axis=0, mode="clip")
        return np.exp(logits, out=logits)

    def _batches(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[_Batch]:
        unused_bits = 65 - len(self.weights).bit_length()
        token_to_text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for start in range(0, len(ids), _BATCH_TOKENS):
            end = min(start + _BATCH_TOKENS, len(ids))
            token_indices = np.arange(start, end)
            text_indices = token_to_text[start:end]
            depths, classes, branches = self.classes.paths(ids[start:end])
            softmax_to_token = np.repeat(token_indices - start, depths)
            rows = _hash_contexts(
                ids, token_indices, token_indices - offsets.take(text_indices)
            ).take(softmax_to_token, axis=1)
            rows += classes.view(np.uint64)
            rows *= _HASH_MULTIPLIER
            rows >>= unused_bits
            yield _Batch(
                text_indices.take(softmax_to_token),
                classes,
                branches,
                rows.view(np.int64),
            )


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a copy of the weights aligned so that each row occupies a single cache line.

    This also replaces an unpickled array's dtype instance, which disables the ``add.at`` fast path.
    """
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = weights
    return aligned


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given ``rows`` of ``weights`` in place.

    ``np.add.at`` is fast only on 1-D arrays. Viewing column pairs as complex64 halves the calls.
    """
    for column, column_updates in zip(
        weights.view(np.complex64).T, updates.view(np.complex64).T
    ):
        np.add.at(column, rows, column_updates)


def _hash_contexts(
    ids: np.ndarray, token_indices: np.ndarray, positions_in_text: np.ndarray
) -> np.ndarray:
    """Return one hash per feature and token, zero-padding context before the start of a text."""
    hashes = np.empty((len(FEATURES), len(token_indices)), np.uint64)
    for feature, distances in enumerate(FEATURES):
        context_hash = np.uint64(feature << 32)
        for distance in distances:
            context_ids = (
                ids.take(token_indices - distance, mode="clip").astype(np.uint64) + 1
            )
            context_hash = (
                context_hash + context_ids * (positions_in_text >= distance) + 1
            ) * _HASH_MULTIPLIER
            context_hash ^= context_hash >> 32
        hashes[feature] = context_hash
    return hashes
