"""Byte pair encoding (BPE) merges over a linked list, using a priority queue indexed by a hierarchical bitmap."""

from collections.abc import Mapping

import numpy as np

_WORD_BITS = 64
_PAIR_BATCH_SIZE = 1 << 18


class RankQueue:
    """A bucket priority queue of linked-list positions, keyed by merge rank.

    Leaf bits mark non-empty buckets, and each higher-level bit marks a non-zero word in the level below, so finding
    the lowest rank takes one find-first-set per level.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BpeMerger:
    """Merges adjacent tokens whose concatenation is in the vocabulary, lowest rank first and then left to right.

    ``gap`` is a sentinel id that never merges. Many pre-tokens can share one list, separated by gaps, and each bucket
    is merged as a batch, so the cost scales with the total byte count regardless of pre-token boundaries.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.gap = max(ranks.values()) + 1
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, merged_ranks = zip(*pairs, (np.iinfo(np.int64).max, self.gap))
        self._keys = np.array(keys, np.int64)
        self._merged = np.array(merged_ranks, np.int32)

    def merge(self, tokens: np.ndarray) -> None:
        """Merge ``tokens`` in place, replacing each pair's right token with ``gap``. Both ends must be ``gap``."""
        prev_pos, next_pos = (
            np.arange(offset, len(tokens) + offset, dtype=np.int32)
            for offset in (-1, 1)
        )
        pair_ranks = np.full(len(tokens), self.gap, np.int32)
        queue = RankQueue(self.gap)

        def enqueue(starts: np.ndarray, ranks: np.ndarray) -> None:
            pair_ranks[starts] = ranks
            entries = np.sort((np.int64(ranks) << 32 | starts)[ranks != self.gap])
            if len(entries):
                ranks = entries >> 32
                starts = entries.astype(np.int32)
                boundaries = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
                for rank, begin, end in zip(
                    ranks[boundaries].tolist(), boundaries, [*boundaries[1:], None]
                ):
                    queue.push(rank, starts[begin:end])

        for batch_start in range(0, len(tokens) - 1, _PAIR_BATCH_SIZE):
            batch = tokens[batch_start : batch_start + _PAIR_BATCH_SIZE + 1]
            enqueue(
                np.arange(batch_start, batch_start + len(batch) - 1),
                self._rank_of(batch[:-1], batch[1:]),
            )

        while queue:
            rank, entries = queue.pop()
            # An entry is stale if its pair has changed since it was queued.
            valid_starts = np.sort(entries[pair_ranks.take(entries) == rank])
            if not len(valid_starts):
                continue
            left = _drop_overlapping_pairs(valid_starts, next_pos)
            right = next_pos.take(left)
            successors = next_pos.take(right)
            adjacent_to_next = np.append(successors[:-1] == left[1:], False)
            prev_tokens = tokens.take(prev_pos.take(left))
            prev_tokens[1:][adjacent_to_next[:-1]] = rank
            prev_ranks = self._rank_of(prev_tokens, rank)
            next_ranks = self._rank_of(rank, tokens.take(successors))

            # In some vocabularies a merge can create a lower-rank pair, which takes priority over the remaining merges.
            if (has_lower_rank := np.minimum(prev_ranks, next_ranks) < rank).any():
                planned = (
                    left,
                    right,
                    successors,
                    adjacent_to_next,
                    prev_ranks,
                    next_ranks,
                )
                left, right, successors, adjacent_to_next, prev_ranks, next_ranks = (
                    x[: has_lower_rank.argmax() + 1] for x in planned
                )
                adjacent_to_next[-1] = False
                queue.push(rank, valid_starts[valid_starts > left[-1]])

            tokens[left] = rank
            tokens[right] = pair_ranks[right] = self.gap
            next_pos[left], prev_pos[successors] = successors, left
            non_adjacent = ~adjacent_to_next
            enqueue(
                np.append(prev_pos.take(left), left[non_adjacent]),
                np.append(prev_ranks, next_ranks[non_adjacent]),
            )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._merged[indices], self.gap)


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs such as ``aaaa``."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    index = np.arange(len(starts))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return starts[(index - run_start) % 2 == 0]
