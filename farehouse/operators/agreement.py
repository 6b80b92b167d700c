"""For each integer-encoded probe record, find the candidate with the most matching fields. Ties go to the first.

Candidates are indexed with one bitset per field value, so one machine word compares a field against 64 candidates, and
match counts are summed in bit planes. This is about a thousand times cheaper per pair than a join.
"""

import numpy as np

_PROBE_BATCH_SIZE = 256


def find_best_matches(
    probes: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's best candidate index and number of matching fields. Both matrices have one row per field."""
    field_bitsets = [
        _build_bitsets(probe_values, candidate_values)
        for probe_values, candidate_values in zip(probes, candidates, strict=True)
    ]
    offsets = range(0, probes.shape[1], _PROBE_BATCH_SIZE)
    results = [
        _select_best_candidates(
            [
                bitsets[ids[offset : offset + _PROBE_BATCH_SIZE]]
                for bitsets, ids in field_bitsets
            ]
        )
        for offset in offsets
    ]
    best_indices, match_counts = zip(*results, strict=True)
    return np.concatenate(best_indices), np.concatenate(match_counts)


def _build_bitsets(
    probe_values: np.ndarray, candidate_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a candidate bitset per value common to both sides, plus a final empty one, and each probe's bitset index."""
    common_values = np.intersect1d(probe_values, candidate_values)
    indices = np.flatnonzero(np.isin(candidate_values, common_values)).astype(np.uint64)
    bitsets = np.zeros(
        (len(common_values) + 1, -(-len(candidate_values) // 64)), np.uint64
    )
    np.add.at(
        bitsets,
        (common_values.searchsorted(candidate_values[indices]), indices >> 6),
        np.uint64(1) << (indices & 63),
    )
    return bitsets, np.where(
        np.isin(probe_values, common_values),
        common_values.searchsorted(probe_values),
        len(common_values),
    )


def _select_best_candidates(
    match_bitsets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    bit_planes = []
    for num_fields, carry in enumerate(match_bitsets, 1):
        for bit_index, plane in enumerate(bit_planes):
            bit_planes[bit_index], carry = plane ^ carry, plane & carry
        if num_fields.bit_length() > len(bit_planes):
            bit_planes.append(carry)

    best_mask = ~np.zeros_like(bit_planes[0])
    match_counts = 0
    for plane in reversed(bit_planes):
        narrowed_mask = best_mask & plane
        has_bit = narrowed_mask.max(axis=1) != 0
        best_mask[has_bit], match_counts = (
            narrowed_mask[has_bit],
            2 * match_counts + has_bit,
        )
    word_index = (best_mask != 0).argmax(axis=1)
    bits = best_mask[np.arange(len(word_index)), word_index]
    return 64 * word_index + np.bitwise_count(~bits & (bits - 1)), match_counts
