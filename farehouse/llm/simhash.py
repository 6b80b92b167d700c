"""Near-duplicate detection with SimHash, using Golay-code blocking keys to generate candidates.

Fingerprints are deduplicated before any join, and those that share a blocking key form a bucket. Each bucket is split
into slices of bounded size that are joined pairwise, so a skewed bucket is spread over many tasks without losing edges.
Each task verifies the Hamming distances and emits a spanning forest of its edges rather than every matching pair.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from farehouse.llm import golay
from farehouse.llm.batches import (
    annotate_documents,
    slice_by_size,
    counts_to_offsets,
    expand_counts,
    map_batches,
)
from farehouse.llm.words import LOWERCASE_TABLE, Words
from farehouse.operators.components import connected_components, min_component_labels
from farehouse.operators.skew import lookup_join, find_stored_hot_keys
from farehouse.runtime import materialize
from farehouse.session import get_parallelism

SEED = 42

_PAIRS_AT_ONCE, _LINKS_AT_ONCE = 1 << 14, 1 << 19
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = Words.of(texts, LOWERCASE_TABLE)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_idx, shingle_idx = expand_counts(shingle_counts)
    first_word = words.first[text_idx] + shingle_idx
    data = words.data.tobytes()
    spans = zip(
        memoryview(words.starts[first_word]),
        memoryview(words.starts[first_word + shingle_sizes[text_idx]] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], SEED) for start, end in spans),
        np.uint64,
        len(first_word),
    )

    result = np.empty((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(text_idx * 256 + values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
        )
        result[:, byte_idx] = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return result.view(np.int64).ravel()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Words are split on ASCII
    whitespace, and only A-Z is lowercased. A text shorter than a shingle counts as one shingle, and a text that is null
    or has no words gets fingerprint zero. All rows are preserved, including duplicates. Rows with a null id are matched
    like any other, and a group with only null ids has a null ``component_id``. Other columns are ignored.
    ``slice_size`` does not affect the result.
    """
    if not 0 <= max_distance <= golay.MAX_BIT_ERRORS:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_BIT_ERRORS}")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [compute_fingerprints(texts, shingle_words)]

    fingerprinted = materialize(
        annotate_documents(
            docs.select("doc_id", "text"),
            fingerprint_batch,
            "fingerprint bigint",
            keep_text=False,
        )
    )
    distinct = materialize(
        fingerprinted.frame.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id")
        )
    ).frame
    labels = connected_components(
        _build_edges(distinct.select("fingerprint"), max_distance, slice_size)
    )

    labelled = distinct.join(
        labels.frame.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = labelled.withColumn("component", coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups = lookup_join(
        members,
        component_ids,
        ["component"],
        hot=find_stored_hot_keys(labels, ["component"]),
    )
    grouped = lookup_join(
        fingerprinted.frame,
        groups,
        ["fingerprint"],
        hot=find_stored_hot_keys(fingerprinted, ["fingerprint"]),
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the smallest ``doc_id``.

    Null ids sort last. Ties between different texts with the same id are broken by the text's hash, and ties between
    rows with the same id and text are broken arbitrarily.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    groups = near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    key_stats = groups.groupBy(col("doc_id").alias("identity")).agg(
        expr("bool_or(doc_id = component_id) AS stays"), expr("count(*) AS copies")
    )
    # Materialize only the keys to drop or deduplicate. If there are few, the other rows' text is never shuffled.
    duplicate_keys = materialize(
        key_stats.filter("NOT stays OR copies > 1"), repeated=expr("count_if(stays)")
    )
    keyed_docs = docs.select(row_key.alias("identity"), struct("*").alias("document"))
    deduplicated = lookup_join(
        keyed_docs,
        duplicate_keys.frame,
        ["identity"],
        "anti",
        table_rows=duplicate_keys.rows,
        hot=[],
    )
    if duplicate_keys.metrics["repeated"]:
        exact_duplicates = lookup_join(
            keyed_docs,
            duplicate_keys.frame.filter("stays"),
            ["identity"],
            "semi",
            table_rows=duplicate_keys.rows,
            hot=[],
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["identity"]))
    return deduplicated.select("document.*")


def _build_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full set of matching fingerprint pairs."""
    num_partitions = get_parallelism(fingerprints.sparkSession)
    keyed = map_batches(
        fingerprints.repartition(num_partitions, "fingerprint"),
        _generate_blocking_keys,
        "key bigint, fingerprint bigint",
    )
    buckets = keyed.groupBy("key").count().filter("count > 1")
    slice_counts = materialize(
        buckets.select("key", ceil(col("count") / slice_size).alias("slices"))
    )
    members = lookup_join(
        keyed, slice_counts.frame, ["key"], "inner", table_rows=slice_counts.rows
    )
    by_slice = members.groupBy(
        "key", "slices", expr("pmod(xxhash64(fingerprint), slices) AS slice")
    )
    slices = materialize(by_slice.agg(collect_list("fingerprint").alias("ours"))).frame

    skewed_slices = slices.filter("slices > 1")
    left_slices = skewed_slices.selectExpr(
        "key", "ours", "explode(sequence(slice, slices - 1)) AS slice"
    )
    slice_pairs = left_slices.join(
        skewed_slices.selectExpr("key", "slice", "ours AS theirs"), ["key", "slice"]
    )
    tiles = (
        slices.filter("slices = 1")
        .selectExpr("ours", "ours AS theirs")
        .union(slice_pairs.select("ours", "theirs"))
    )
    return map_batches(
        tiles,
        partial(_verify_candidates, max_distance=max_distance),
        "a bigint, b bigint",
    )


def _generate_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_idx, keys = golay.generate_fuzzy_keys(fingerprints.view(np.uint64))
        yield keys.view(np.int64), fingerprints[row_idx]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Sequence]:
    edges, num_edges = [], 0
    for batch in batches:
        for a, b in _iter_candidate_pairs(batch):
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            edges.append(np.stack([a[is_match], b[is_match]]))
            if (num_edges := num_edges + edges[-1].shape[1]) >= _LINKS_AT_ONCE:
                yield _spanning_forest(np.hstack(edges))
                edges, num_edges = [], 0
    if num_edges:
        yield _spanning_forest(np.hstack(edges))


def _iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[Sequence[np.ndarray]]:
    """Yield the cross product of each tile's two fingerprint lists: large tiles as matrices, small ones in batches."""
    left, right = (column.flatten().to_numpy() for column in tiles.columns)
    left_sizes, right_sizes = (
        column.value_lengths().to_numpy().astype(np.int64) for column in tiles.columns
    )
    left_offsets = counts_to_offsets(left_sizes)
    right_offsets = counts_to_offsets(right_sizes)
    for chunk in slice_by_size(left_sizes * right_sizes, _PAIRS_AT_ONCE):
        left_values = left[left_offsets[chunk.start] : left_offsets[chunk.stop]]
        if chunk.stop == chunk.start + 1:
            yield np.broadcast_arrays(
                left_values[:, None],
                right[right_offsets[chunk.start] : right_offsets[chunk.stop]],
            )
        else:
            tile_idx = chunk.start + expand_counts(left_sizes[chunk])[0]
            row, column = expand_counts(right_sizes[tile_idx])
            yield left_values[row], right[right_offsets[tile_idx][row] + column]


def _spanning_forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    endpoints = pa.array(edges.ravel()).dictionary_encode()
    nodes = endpoints.dictionary.to_numpy()
    roots = nodes[
        min_component_labels(
            *endpoints.indices.to_numpy().astype(np.int64).reshape(edges.shape),
            len(nodes),
        )
    ]
    return nodes[nodes != roots], roots[nodes != roots]
