"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a word and each of its
one-bit neighbours yields one or six codewords. Two words that differ in at most two bits share a neighbour, and
therefore a codeword. The same holds for a concatenation of independently decoded segments.

Each fingerprint is split into three segments. If at most four bits differ, some pair of segments contains at most two
of them, so generating keys for every pair of segments gives no false negatives.
"""

from itertools import combinations

import numpy as np

# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 8

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Return a row of codeword indices per word: its own, then one for each of its ``width`` single-bit flips."""
    flip_masks = np.append(0, 1 << np.arange(width))
    return (
        words[:, None]
        ^ flip_masks
        ^ _SYNDROME_TABLE[
            _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
        ]
    ) >> _CHECK_BITS


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel key and fingerprint arrays. Fingerprints within ``max_distance`` bits share at least one key."""
    segment_codewords = [
        find_nearby_codewords(fingerprints >> offset & (1 << width) - 1, width)
        for offset, width in SEGMENTS
    ]
    # Use the largest number of segments for which some combination is guaranteed to have at most two differing bits.
    segments_per_key = 3 if max_distance <= 2 else 2 if max_distance <= 4 else 1
    key_tables = []
    for table_id, segments in enumerate(
        combinations(segment_codewords, segments_per_key)
    ):
        shifted_indices = [
            indices << (_INDEX_BITS * position)
            for position, indices in enumerate(segments)
        ]
        base_keys = table_id << (_INDEX_BITS * segments_per_key) | sum(
            indices[:, :1] for indices in shifted_indices
        )
        key_tables += [
            base_keys - indices[:, :1] + indices for indices in shifted_indices
        ]
    keys = np.sort(np.hstack(key_tables))
    is_distinct = np.diff(keys, prepend=-1) != 0
    return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))
