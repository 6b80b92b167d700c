"""Blocking keys for 64-bit fingerprints: any two within Hamming distance 3 share at least one key.

The (23, 12) Golay code is perfect: every 23-bit word is within three bits of exactly one codeword. Decoding a word and
its 23 one-bit neighbours gives one or six codeword indices (Berkovich and El-Qawasmeh, 2000). Two words that differ in
at most two bits have a common neighbour, so they share an index.

An index has only 12 bits, so each key adds bits that must match exactly. A fingerprint is split into two 23-bit
segments, A and B, and an 18-bit tail. For any placement of three bit errors, at least one key layout still matches:

- A has one or two errors: at least two of the four halves of B and the tail are error-free.
- A has no errors: either B has at most two, or B has all three and both halves of the tail are error-free.
- A has all three errors: all other bits are error-free.

This produces about 38 keys per fingerprint, of 30 to 41 bits each.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_BIT_ERRORS = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _bit_mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


_A, _B = 0, _LENGTH
_HALF_SEGMENT_MASKS = (
    _bit_mask(23, 35),
    _bit_mask(35, 46),
    _bit_mask(46, 55),
    _bit_mask(55, 64),
)
# Each layout is (start bit of the decoded segment, mask of the bits that must match exactly).
_KEY_LAYOUTS = (
    *((_A, mask_a | mask_b) for mask_a, mask_b in combinations(_HALF_SEGMENT_MASKS, 2)),
    (_B, _bit_mask(0, _LENGTH)),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_correction_table() -> tuple[np.ndarray, np.ndarray]:
    """Return six XOR masks per syndrome that map a word's top 12 bits to nearby indices, and which are distinct."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(_LENGTH), n)
        ]
    )
    error_by_syndrome = errors[_compute_syndromes(errors).argsort()]
    flips = 1 << np.arange(_LENGTH)
    neighbour_masks = (
        flips
        ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    ) >> _CHECK_BITS
    unique_masks = [np.unique(masks) for masks in neighbour_masks]
    is_distinct = (
        np.arange(6) < np.array([len(masks) for masks in unique_masks])[:, None]
    )
    return (
        np.array([np.resize(masks, 6) for masks in unique_masks], np.uint64),
        is_distinct,
    )


def find_nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codewords near each 23-bit segment as parallel arrays of segment positions and codeword indices."""
    masks, is_distinct = _build_correction_table()
    syndromes = _compute_syndromes(segments)
    positions, mask_idx = np.nonzero(is_distinct[syndromes])
    return (
        positions,
        segments[positions] >> _CHECK_BITS ^ masks[syndromes[positions], mask_idx],
    )


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of unsigned fingerprints as parallel arrays of fingerprint positions and keys."""
    decoded = {
        start: find_nearby_codewords(fingerprints >> start & _bit_mask(0, _LENGTH))
        for start in (_A, _B)
    }
    all_positions = [np.arange(len(fingerprints))]
    keys = [fingerprints & _bit_mask(_LENGTH, 64)]
    for layout_id, (start, exact_mask) in enumerate(_KEY_LAYOUTS, 1):
        positions, codeword_indices = decoded[start]
        all_positions.append(positions)
        keys.append(
            fingerprints[positions] & exact_mask
            | (codeword_indices | layout_id << _INDEX_BITS) << start
        )
    return np.concatenate(all_positions), np.concatenate(keys)
