"""Benchmark decontamination using word-level Wu-Manber multi-pattern search (1994).

The patterns are the benchmark's word n-grams. A cursor hashes the block of words at its position, and a shift table
gives how far it can advance before any pattern could end. When the shift is zero, the hashes of the last and first
blocks select a bucket of candidate patterns, which are verified word by word. The search is vectorized with NumPy by
advancing many cursors at once, each over its own segment of the input.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from farehouse.llm.batches import (
    annotate_documents,
    slice_by_size,
    expand_counts,
    sanitize_text,
)
from farehouse.llm.words import STRIP_PUNCTUATION_TABLE, Words
from farehouse.operators.skew import hot_keys, lookup_join
from farehouse.runtime import materialize

BLOCK_WORDS = 3

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_CURSOR = 128
_COMPARED_AT_ONCE = 1 << 18
_HIT_LISTS = ("hit_words", "item_ids")


class _WindowIndex:
    """Index of n-grams of one length. Lengths are indexed separately so a very short item cannot limit every shift."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        self.words = words
        self.length = length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        self.table_bits = min(24, max(12, (len(starts) * 64).bit_length()))
        max_shift = length - self.block + 1
        self.shift = np.full(
            1 << self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self.shift[self._hash(words, starts + offset)] = (
                length - self.block - offset
            )

        # Deduplicate n-grams into patterns, each mapped to the slice of `self.items` listing the items that contain it.
        buckets = self._bucket(words, starts)
        order = np.lexsort(
            [*(words[starts + offset] for offset in range(length)), buckets]
        )
        ngrams = sliding_window_view(words, length)[starts[order]]
        unique_idx = np.flatnonzero(
            np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        )
        self.starts = starts[order[unique_idx]].astype(np.int32)
        self.buckets = buckets[order[unique_idx]]
        self.items = item_indices[order].astype(np.int32)
        self.first_item = np.append(unique_idx, len(order)).astype(np.int32)

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + words[starts + offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> 64 - self.table_bits).view(np.int64)

    def _bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(
            words, starts + self.length - self.block
        ) << self.table_bits | self._hash(words, starts)

    def _possible_starts(self, words: np.ndarray) -> np.ndarray:
        num_positions = len(words) - self.length + 1
        cursors = np.arange(0, num_positions, _WORDS_PER_CURSOR)
        stops = np.minimum(cursors + _WORDS_PER_CURSOR, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[self._hash(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start positions, pattern indices) for the matches in a sequence of word IDs."""
        candidates = self._possible_starts(words)
        buckets = self._bucket(words, candidates)
        bucket_starts = self.buckets.searchsorted(buckets)
        bucket_sizes = self.buckets.searchsorted(buckets, "right") - bucket_starts
        for batch in slice_by_size(bucket_sizes, _COMPARED_AT_ONCE):
            candidate_idx, bucket_offsets = expand_counts(bucket_sizes[batch])
            starts = candidates[batch][candidate_idx]
            patterns = bucket_starts[batch][candidate_idx] + bucket_offsets
            for offset in range(self.length):
                is_match = (
                    words[starts + offset] == self.words[self.starts[patterns] + offset]
                )
                starts = starts[is_match]
                patterns = patterns[is_match]
            yield starts, patterns


class BenchmarkIndex:
    """Search index over the word n-grams of a set of benchmark items."""

    def __init__(self, item_ids: list[str], texts: pa.Array, ngram_size: int):
        tokenized = Words.of(texts, STRIP_PUNCTUATION_TABLE)
        self.item_ids = item_ids
        self.vocabulary = tokenized.vocabulary()
        self.patterns = []
        words = tokenized.numbered(self.vocabulary)
        lengths = np.minimum(tokenized.counts, ngram_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, offsets = expand_counts(
                np.where(lengths == length, tokenized.counts - length + 1, 0)
            )
            self.patterns.append(
                _WindowIndex(
                    words, tokenized.first[item_indices] + offsets, item_indices, length
                )
            )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        """Return each text's word count, the positions of words in matching n-grams, and the matched item IDs."""
        tokenized = Words.of(texts, STRIP_PUNCTUATION_TABLE)
        words = tokenized.numbered(self.vocabulary)
        is_hit = np.zeros(len(words), bool)
        matched_items = [set() for _ in range(len(texts))]
        for index in self.patterns:
            for starts, patterns in index.occurrences(words):
                text_ids = tokenized.text_of(starts)
                in_bounds = starts + index.length <= tokenized.first[text_ids + 1]
                is_hit[starts[in_bounds, None] + np.arange(index.length)] = True
                for text_id, pattern in set(
                    zip(
                        text_ids[in_bounds].tolist(),
                        patterns[in_bounds].tolist(),
                        strict=True,
                    )
                ):
                    matched_items[text_id].update(
                        index.items[
                            slice(*index.first_item[pattern : pattern + 2])
                        ].tolist()
                    )
        hits = np.flatnonzero(is_hit)
        positions = (hits - tokenized.first[tokenized.text_of(hits)]).astype(np.int32)
        matched_ids = [
            sorted({self.item_ids[item] for item in items}) for items in matched_items
        ]
        return (
            tokenized.counts,
            pa.ListArray.from_arrays(hits.searchsorted(tokenized.first), positions),
            matched_ids,
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_overlap_percent: int = 5,
    keep_text: bool = False,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to each row, replacing columns of these names.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. ``hit_words`` lists the positions
    of words within a match of any ``ngram_size`` consecutive words of a ``benchmark_df`` text, or of the whole text if
    it is shorter. ``item_ids`` holds the matched texts' IDs as sorted strings. A document is contaminated if it has a
    hit and at least ``min_overlap_percent`` of its words are hits. Null texts have no words, a null ``item_id`` is
    treated as the empty string, and rows that share an ID count as one item.

    About ``index_bytes`` of benchmark text are indexed and broadcast at a time. A larger benchmark takes multiple
    passes over the documents and gives the same result. Only hits are materialized between passes, never texts.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark_df.select(item_id, sanitize_text().alias("text")).distinct()
    total_bytes = items_df.agg(
        expr("coalesce(sum(octet_length(text) + octet_length(item_id) + 8), 0)")
    ).first()[0]
    num_passes = total_bytes // index_bytes + 1

    def search_shard(df: DataFrame, shard_id: int, keep_text: bool) -> DataFrame:
        shard = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_passes}) = {shard_id}"
        ).toArrow()
        index = BenchmarkIndex(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), ngram_size
        )
        schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
        return annotate_documents(
            df,
            partial(_search_index, docs_df.sparkSession.sparkContext.broadcast(index)),
            schema,
            keep_text,
        )

    annotated_df = (
        search_shard(docs_df, 0, keep_text)
        if num_passes == 1
        else _search_in_passes(docs_df, search_shard, num_passes, keep_text)
    )
    is_contaminated = f"size(hit_words) > 0 AND 100L * size(hit_words) >= {min_overlap_percent} * n_words"
    return annotated_df.withColumn("contaminated", expr(is_contaminated))


def _search_in_passes(
    docs_df: DataFrame,
    search_shard: Callable[[DataFrame, int, bool], DataFrame],
    num_passes: int,
    keep_text: bool,
) -> DataFrame:
    """Annotate the full rows in one pass, then join in the other passes' hits, materialized by text digest."""
    digest_col, hits_col = (
        "_" * max(map(len, docs_df.columns)) + name for name in ("digest", "stored")
    )

    def add_digest(df: DataFrame) -> DataFrame:
        return df.withColumn(digest_col, unhex(sha2(sanitize_text(), 256)))

    texts_df = docs_df.select("text")
    shard_dfs = (
        search_shard(add_digest(texts_df), i, False).filter("size(hit_words) > 0")
        for i in range(1, num_passes)
    )
    hits_df = reduce(
        DataFrame.union,
        [materialize(shard_df.distinct()).frame for shard_df in shard_dfs],
    )
    hit_lists = struct(
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in _HIT_LISTS
        )
    )
    # Count long lists as multiple rows so that the broadcast row limit also bounds the size in bytes.
    weight = expr(f"coalesce(sum(1 + octet_length(to_json({hits_col})) DIV 100), 0)")
    lookup = materialize(
        hits_df.groupBy(digest_col).agg(hit_lists.alias(hits_col)), weight=weight
    )

    annotated_df = search_shard(add_digest(docs_df), 0, keep_text)
    hot_digests = hot_keys(texts_df, [digest_col], add_digest)
    joined_df = lookup_join(
        annotated_df,
        lookup.frame,
        [digest_col],
        table_rows=lookup.metrics["weight"],
        hot=hot_digests,
    )
    merged_cols = {
        name: sort_array(coalesce(array_union(name, f"{hits_col}.{name}"), name))
        for name in _HIT_LISTS
    }
    return joined_df.withColumns(merged_cols).drop(digest_col, hits_col)


def _search_index(index: Broadcast, texts: pa.Array) -> tuple:
    return index.value.search(texts)
