"""Column-wise suffix sorting for a collection of strings (Bauer, Cox, Rosone and Sciortino, WABI 2012).

A work file holds one entry per suffix inserted so far, in sorted order: the symbol preceding the suffix (the
Burrows-Wheeler transform, BWT) and the length of its longest common prefix with the previous suffix (LCP). Each pass
rewrites the file sequentially and inserts one symbol from every string. It also tracks symbol counts and running
minima, which determine the insert positions and LCP values of the next column's suffixes. Suffixes are never compared.
Shorter strings start in later passes, so that all strings end in the last pass and finished ones are never recopied.

Strings are the rows of a byte matrix, right-aligned and padded with ``END``, which they must not contain.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from farehouse.llm.batches import counts_to_offsets
from farehouse.llm.storage import WorkFile

END = 0
MAX_SUBSTRING_LENGTH = 253

# Number of file entries that a pass holds in memory at a time.
CHUNK_SIZE = 1 << 17

_LCP_INFINITY = 255
_ALPHABET = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class _PassUpdates:
    """The rows that a pass inserts and the rows whose LCP it updates, both in ascending order."""

    new_rows: np.ndarray
    lcp_rows: np.ndarray
    lcp: np.ndarray

    def merge(
        self, reader: pa.NativeFile, symbols: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the new file's entries ``start:stop``, each a BWT byte and an LCP byte, and a mask of the inserts."""
        inserted = slice(*self.new_rows.searchsorted((start, stop)))
        updated = slice(*self.lcp_rows.searchsorted((start, stop)))
        insert_positions = self.new_rows[inserted] - start
        is_new = np.zeros(stop - start, bool)
        is_new[insert_positions] = True
        entries = np.empty(stop - start, "<u2")
        entries[~is_new] = np.frombuffer(
            reader.read(2 * (len(entries) - len(insert_positions))), "<u2"
        )
        entries[insert_positions] = symbols[inserted]
        entries.view(np.uint8)[1::2][self.lcp_rows[updated] - start] = self.lcp[updated]
        return entries, is_new


class _SparseTable:
    """Answers range minimum queries using precomputed minima of ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            count = len(values) - (1 << level) + 1
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:count],
                prev_level[half : half + count],
                out=self._table[level, :count],
            )

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        level = ((stop - start).astype(np.float64).view(np.int64) >> 52) - 1023
        row_offset = level * self._table.shape[1]
        return np.minimum(
            self._table.take(row_offset + start),
            self._table.take(row_offset + stop - (1 << level)),
        )


class _NextPassBuilder:
    """Computes the next pass's updates from the chunks written by the current pass.

    If a suffix is preceded by the n-th ``c`` of the BWT, extending it gives the n-th suffix that starts with ``c``
    (LF mapping). Its LCP is one more than the minimum LCP since the previous ``c``, or zero if there is none.
    """

    def __init__(self):
        self._seen = np.zeros(256, np.int64)
        self._since_last = np.zeros(256, np.uint8)
        self._found = []

    def scan(self, entries: np.ndarray, is_new: np.ndarray) -> None:
        bwt = entries.astype(np.uint8)
        extended_lcp = np.append(
            (entries >> 8).astype(np.uint8) + 1, np.uint8(_LCP_INFINITY)
        )
        order = bwt.argsort(kind="stable")
        offsets = np.append(bwt.searchsorted(_ALPHABET, sorter=order), len(bwt))
        counts = np.diff(offsets)
        present_symbols = np.flatnonzero(counts)

        # Inserting a suffix also changes the LCP of the next one. A symbol's first entry in this chunk may follow an
        # entry inserted in an earlier chunk.
        is_new = is_new.take(order)
        is_affected = is_new.copy()
        is_affected[1:] |= is_new[:-1]
        is_affected[offsets[present_symbols]] = True
        affected_indices = np.flatnonzero(is_affected)
        rows = order[affected_indices]
        range_starts = order[affected_indices - 1] + 1
        first_occurrences = affected_indices.searchsorted(offsets[present_symbols])
        range_starts[first_occurrences] = 0

        range_min = _SparseTable(extended_lcp)
        lcp = range_min.between(range_starts, rows + 1)
        lcp[first_occurrences] = np.minimum(
            lcp[first_occurrences], self._since_last[present_symbols]
        )
        symbols = bwt[rows]
        self._found.append(
            (
                symbols,
                affected_indices + (self._seen - offsets[:-1]).take(symbols),
                lcp,
                is_new[affected_indices],
            )
        )

        self._seen += counts
        self._since_last = np.minimum(self._since_last, extended_lcp.min())
        self._since_last[present_symbols] = range_min.between(
            order[offsets[present_symbols + 1] - 1] + 1, len(extended_lcp)
        )

    def changes(self, num_strings: int) -> _PassUpdates:
        symbols, ranks, lcp, is_new = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        order = _argsort_non_terminal(symbols)
        bucket_starts = num_strings - self._seen[END] + counts_to_offsets(self._seen)
        rows = (bucket_starts.take(symbols) + ranks)[order]
        return _PassUpdates(rows.compress(is_new[order]), rows, lcp[order])


def _argsort_non_terminal(symbols: np.ndarray) -> np.ndarray:
    """Return the indices of all symbols except ``END``, sorted by symbol and then by index."""
    return symbols.argsort(kind="stable")[np.count_nonzero(symbols == END) :]


def build(
    strings: np.ndarray, work_dir: str, chunk_size: int = CHUNK_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Build the collection's BWT and LCP array. Empty suffixes come first, and ties preserve the input order."""
    num_strings = len(strings)
    is_symbol = strings != END
    left_aligned = np.full_like(strings, END)
    left_aligned[is_symbol[:, ::-1]] = strings[is_symbol]
    columns = (
        [
            *np.ascontiguousarray(left_aligned.T[::-1]),
            np.full(num_strings, END, np.uint8),
        ]
        if num_strings
        else []
    )
    active_ids = np.arange(num_strings)
    updates = _PassUpdates(active_ids, active_ids, np.zeros(num_strings, np.uint8))
    num_entries = 0
    with WorkFile(work_dir) as work_file:
        for prev_column, column in pairwise(columns[:1] + columns):
            starting_ids = np.flatnonzero((prev_column == END) & (column != END))
            symbols, next_pass = column[active_ids], _NextPassBuilder()
            num_entries += len(symbols)
            with work_file.rewrite() as (reader, writer):
                for start in range(0, num_entries, chunk_size):
                    entries, is_new = updates.merge(
                        reader, symbols, start, min(start + chunk_size, num_entries)
                    )
                    # The empty suffix of string i is in row i, and its symbol is set in the pass where the string starts.
                    ids_in_chunk = starting_ids[
                        slice(*starting_ids.searchsorted((start, start + chunk_size)))
                    ]
                    entries[ids_in_chunk - start], is_new[ids_in_chunk - start] = (
                        column[ids_in_chunk],
                        True,
                    )
                    writer.write(entries)
                    next_pass.scan(entries, is_new)
            started_ids = np.concatenate([starting_ids, active_ids])
            active_ids, updates = started_ids[
                _argsort_non_terminal(column[started_ids])
            ], next_pass.changes(num_strings)
        entries = np.frombuffer(work_file.read(), np.uint8)
    return entries[0::2].copy(), entries[1::2].copy()


def compute_substring_classes(
    strings: np.ndarray, length: int, work_dir: str
) -> np.ndarray:
    """Assign a class ID to every substring of ``length`` symbols. Substrings share an ID if and only if they are equal.

    Entry ``[j, s]`` is the ID of the substring ending ``j`` symbols before the end of string ``s``, or 0 if there is
    none.
    """
    bwt, lcp = build(strings, work_dir)
    class_ids = np.cumsum(lcp < length, dtype=np.int32)

    lf_mapping = np.zeros(len(bwt), np.int32)
    bucket_start = len(strings)
    for symbol in np.setdiff1d(pa.array(bwt).unique(), [END]).astype(np.uint8):
        positions = np.flatnonzero(bwt == symbol)
        lf_mapping[positions] = np.arange(bucket_start, bucket_start + len(positions))
        bucket_start += len(positions)

    rows = np.arange(len(strings))
    class_ids_by_offset = []
    for suffix_length in range(1, strings.shape[1] + 1):
        rows = lf_mapping.take(rows)
        if suffix_length >= length:
            class_ids_by_offset.append(
                np.where(strings[:, -suffix_length] != END, class_ids.take(rows), 0)
            )
    return np.stack(class_ids_by_offset)
