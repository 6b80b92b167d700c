"""Exact substring deduplication using a suffix index that is built column by column.

A window is a ``length``-byte substring of one document. Every window that also occurs in a document with a smaller id
is removed. The index in ``bwt`` finds equal windows, but it needs one pass per symbol of its longest string, and a
single index over the whole corpus would run as one task. Documents are therefore split into short overlapping passages,
which are partitioned across many independent indexes so that equal windows always land in the same one:

1. A window's anchor is its minimizer, the smallest hash of its 24-byte substrings, so equal windows have equal anchors.
   A passage is a run of consecutive windows with the same anchor. Each block of documents counts its anchors.
2. Each anchor's bucket sums the counts. A passage whose anchor occurs only once in the corpus cannot be a duplicate.
3. Each block deduplicates its remaining passages and sends them to their anchors' buckets. The passages of a hot anchor
   are split into single windows and partitioned by content hash, which spreads them across all buckets.
4. Each bucket indexes its passages and reports to the blocks which of their windows occur in an earlier document.
5. The blocks remove those windows.

The steps exchange messages: rows whose array columns hold all the entries from one ``sender`` to one ``address``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from farehouse.llm import bwt
from farehouse.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    expand_counts,
    to_byte_buffer,
    sanitize_text,
)
from farehouse.operators.skew import hot_keys, is_hot_key
from farehouse.runtime import materialize, create_scratch_folder, ship_package

ANCHOR_BYTES = 24
MAX_WINDOW_BYTES = 200

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_CHUNK_SIZE = 1 << 16

_COUNTS_SCHEMA = "address int, sender int, tag array<int>, count array<int>"
# Bit j of `mask` marks the window that ends j bytes before the end of its passage. Windows removed from the identical
# passage that ends at `twin` are removed from this passage too.
_REPEATS_SCHEMA = (
    "address int, sender int, end array<int>, twin array<int>, mask array<int>"
)
_PASSAGES_SCHEMA = f"{_REPEATS_SCHEMA}, owner array<bigint>, passages binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    hot_anchor_threshold: int = 20_000,
) -> DataFrame:
    """Remove from each text every ``length``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive)
    and the ``kept`` bytes. A span boundary can fall inside a multi-byte character. Substrings are always matched
    against the original input, and repeats within a single document are kept. Null text is treated as empty, rows with
    the same id are not deduplicated against each other, null ids sort last, and other columns are ignored.

    Text is processed in blocks of about ``block_bytes``, and an anchor with more than ``hot_anchor_threshold`` passages
    is split across buckets. Neither setting affects the result.
    """
    if not ANCHOR_BYTES <= length <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"length must be from {ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes"
        )
    spark = docs.sparkSession
    ship_package(spark)
    texts = _salt_hot_ids(
        docs.select(
            col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
        )
    )
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    search = _DuplicateSubstringSearch(
        length,
        total_bytes // block_bytes + 1,
        hot_anchor_threshold,
        create_scratch_folder(spark, "suffixes"),
    )

    def group_by_block() -> GroupedData:
        block_id = pmod(xxhash64("doc_id", "text", "salt"), lit(search.buckets)).cast(
            "int"
        )
        return texts.select("doc_id", "text", block_id.alias("block")).groupBy("block")

    def apply_per_bucket(messages: DataFrame, step: Callable, schema: str) -> DataFrame:
        return messages.groupBy("address").applyInArrow(
            lambda received: step(received), schema
        )

    def apply_per_block(messages: DataFrame, step: Callable, schema: str) -> DataFrame:
        cogrouped = group_by_block().cogroup(messages.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda block, received: step(block, received), schema
        )

    anchor_counts = group_by_block().applyInArrow(
        lambda block: search.count_anchors(block), _COUNTS_SCHEMA
    )
    repeated_anchors = apply_per_bucket(
        anchor_counts, search.add_counts, _COUNTS_SCHEMA
    )
    passages = apply_per_block(repeated_anchors, search.send_passages, _PASSAGES_SCHEMA)
    duplicates = apply_per_bucket(passages, search.find_repeats, _REPEATS_SCHEMA)
    return apply_per_block(duplicates, search.cut, _RESULT_SCHEMA)


def _salt_hot_ids(texts: DataFrame) -> DataFrame:
    """Add a unique ``salt`` to rows with a hot id, so that a heavily duplicated row cannot overload one block.

    The salted rows are materialized so that their block assignment is stable across steps and task retries.
    """
    if not (hot_ids := hot_keys(texts.select("doc_id"), ["doc_id"])):
        return texts.withColumn("salt", lit(None))
    is_hot = is_hot_key(["doc_id"], hot_ids)
    salted = materialize(
        texts.filter(is_hot).withColumn("salt", monotonically_increasing_id())
    )
    return texts.filter(~is_hot).unionByName(salted.frame, allowMissingColumns=True)


class _TextBlock:
    """The concatenated texts of a block, sorted so that offsets are stable across steps and task retries."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.ids = docs["doc_id"].combine_chunks()
        self.data, self.bounds = to_byte_buffer(docs["text"].combine_chunks())

    def doc_ending(self, ends: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(ends) - 1


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Implements the five steps. A 64-bit anchor key is a bucket and a ``tag``. Collisions only add candidates."""

    length: int
    buckets: int
    hot_passages: int
    folder: str

    @property
    def most_windows(self) -> int:
        return min(self.length - ANCHOR_BYTES + 1, 31)

    @property
    def width(self) -> int:
        return self.length + self.most_windows - 1

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        block = _TextBlock(docs)
        anchors, counts = np.unique(self._passages(block)[0], return_counts=True)
        return _pack_messages(
            anchors >> 32,
            block.number,
            tag=anchors.astype(np.int32),
            count=counts.astype(np.int32),
        )

    def add_counts(self, messages: pa.Table) -> pa.Table:
        senders, tags, counts = _unpack_messages(messages, "tag", "count")
        tag_idx = pa.array(tags).dictionary_encode().indices.to_numpy()
        totals = (
            np.bincount(tag_idx, counts)
            .clip(max=np.iinfo(np.int32).max)
            .astype(np.int32)[tag_idx]
        )
        is_repeated = totals > 1
        return _pack_messages(
            senders[is_repeated],
            messages["address"][0].as_py(),
            tag=tags[is_repeated],
            count=totals[is_repeated],
        )

    def send_passages(self, docs: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        block = _TextBlock(docs)
        anchors, ends, window_counts = self._passages(block)
        buckets, tags, counts = _unpack_messages(repeated_anchors, "tag", "count")
        anchor_idx = pc.index_in(
            anchors, pa.array(buckets.astype(np.int64) << 32 | tags.view(np.uint32))
        )
        totals = np.append(counts, 1)[anchor_idx.fill_null(-1).to_numpy()]
        is_hot = totals > self.hot_passages
        source_idx, ends, window_counts = _split_runs(
            ends, window_counts * (totals > 1), np.where(is_hot, 1, self.most_windows)
        )

        strings, inverse = _deduplicate_rows(self._strings(block, ends, window_counts))
        first_idx = np.unique(inverse, return_index=True)[1]
        doc_ids = block.ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            block.doc_ending(ends)
        ]
        address = anchors[source_idx[first_idx]] >> 32
        has_hot_anchor = is_hot[source_idx[first_idx]]
        address[has_hot_anchor] = _hash_rows(strings[has_hot_anchor]) % self.buckets

        ends = ends.astype(np.int32)
        canonical_idx = first_idx[inverse]
        outgoing = _pack_messages(
            address,
            block.number,
            end=ends[first_idx],
            owner=doc_ids[first_idx],
            row=np.arange(len(first_idx)),
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(strings[rows].tobytes()) for rows in outgoing["row"].to_numpy()
        ]
        outgoing = outgoing.drop_columns("row").append_column(
            "passages", pa.array(compressed, pa.binary())
        )

        # Route duplicate passages through a per-block address to avoid skew. They reuse the first occurrence's result.
        is_duplicate = canonical_idx != np.arange(len(canonical_idx))
        mask = np.where(
            doc_ids > doc_ids[canonical_idx], (1 << window_counts) - 1, 0
        ).astype(np.int32)[is_duplicate]
        block_address = np.full(len(mask), self.buckets + block.number)
        deferred = _pack_messages(
            block_address,
            block.number,
            end=ends[is_duplicate],
            twin=ends[canonical_idx[is_duplicate]],
            mask=mask,
        )
        return pa.concat_tables([deferred, outgoing], promote_options="default")

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        bucket = messages["address"][0].as_py()
        if bucket >= self.buckets:
            senders, ends, canonical_ends, masks = _unpack_messages(
                messages, "end", "twin", "mask"
            )
            return _pack_messages(
                senders, bucket, end=ends, twin=canonical_ends, mask=masks
            )

        senders, ends, doc_ids = _unpack_messages(messages, "end", "owner")
        passage_bytes = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                messages["passages"].to_pylist(),
            )
        )
        strings, inverse = _deduplicate_rows(
            np.frombuffer(passage_bytes, np.uint8).reshape(-1, self.width)
        )
        classes = bwt.compute_substring_classes(strings, self.length, self.folder)

        doc_rank = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
        min_rank = np.full(classes.max() + 1, len(doc_ids), np.int32)
        for class_ids in classes:
            np.minimum.at(min_rank, class_ids[inverse], doc_rank)
        min_rank[0] = len(doc_ids)
        masks = np.zeros(len(doc_ids), np.int32)
        for bit, class_ids in enumerate(classes):
            masks |= (min_rank[class_ids][inverse] < doc_rank).astype(np.int32) << bit
        has_match = masks != 0
        return _pack_messages(
            senders[has_match],
            bucket,
            end=ends[has_match],
            twin=ends[has_match],
            mask=masks[has_match],
        )

    def cut(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _TextBlock(docs)
        _, ends, canonical_ends, masks = _unpack_messages(
            duplicates, "end", "twin", "mask"
        )
        mask_by_end = np.zeros(len(block.data) + 1, np.int32)
        mask_by_end[ends] = masks
        masks = masks | mask_by_end[canonical_ends]
        is_duplicate_end = np.zeros(len(block.data) + 1, bool)
        for bit in range(self.most_windows):
            is_duplicate_end[ends[masks >> bit & 1 == 1] - bit] = True

        ends = np.flatnonzero(is_duplicate_end)
        doc_idx = block.doc_ending(ends)
        is_span_start = (np.diff(ends, prepend=0) > self.length) | (
            np.diff(doc_idx, prepend=-1) != 0
        )
        starts = ends[is_span_start] - self.length
        ends = ends[np.roll(is_span_start, -1)]
        doc_idx = doc_idx[is_span_start]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = doc_idx.searchsorted(np.arange(len(block.bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - block.bounds[doc_idx], ends - block.bounds[doc_idx]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    kept_bytes,
                    block.bounds - counts_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _passages(self, block: _TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's anchor, end offset and window count. Every window belongs to exactly one passage."""
        sizes = np.diff(block.bounds)
        windows_per_doc = np.maximum(sizes - self.length + 1, 0)
        is_window_start = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([windows_per_doc, sizes - windows_per_doc]).ravel(),
        )
        runs = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for offset in range(0, len(block.data) - self.length + 1, _HASH_CHUNK_SIZE):
            minimizers = _minimizer_hashes(
                block.data[offset : offset + _HASH_CHUNK_SIZE + self.length - 1],
                self.length,
            )
            is_valid = is_window_start[offset : offset + len(minimizers)]
            starts = np.append(
                0,
                np.flatnonzero(
                    (minimizers[1:] != minimizers[:-1])
                    | (is_valid[1:] != is_valid[:-1])
                )
                + 1,
            )
            window_counts = np.diff(starts, append=len(minimizers))
            runs.append(
                (
                    minimizers[starts],
                    offset + starts + window_counts + self.length - 1,
                    window_counts * is_valid[starts],
                )
            )
        hashes, ends, window_counts = map(np.concatenate, zip(*runs, strict=True))
        hashes = _mix_hash(_mix_hash(hashes))
        anchors = ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )
        source_idx, ends, window_counts = _split_runs(
            ends, window_counts, np.full(len(ends), self.most_windows)
        )
        return anchors[source_idx], ends, window_counts

    def _strings(
        self, block: _TextBlock, ends: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Encode passages for the index. Valid UTF-8 never contains byte 255, so adding one frees zero for padding."""
        padded = np.concatenate(
            [np.full(self.width, bwt.END, np.uint8), block.data + 1]
        )
        strings = np.lib.stride_tricks.sliding_window_view(padded, self.width)[ends]
        strings[:, : self.most_windows] *= (
            np.arange(self.most_windows, 0, -1) <= window_counts[:, None]
        )
        return strings


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> 29


def _minimizer_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer of every ``length``-byte window: the smallest hash of its 24-byte substrings."""
    u64_hashes = _mix_hash(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    min_hashes = (
        (u64_hashes[:-16] * _HASH_MULTIPLIER + u64_hashes[8:-8]) * _HASH_MULTIPLIER
        + u64_hashes[16:]
    ) * _HASH_MULTIPLIER
    width, target_width = 1, length - ANCHOR_BYTES + 1
    while step := min(width, target_width - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _hash_rows(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for column in strings.T:
        hashes = _mix_hash(hashes + column)
    return hashes


def _split_runs(
    ends: np.ndarray, window_counts: np.ndarray, max_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into parts of at most ``max_windows`` windows. Return each part's run index, end and window count."""
    run_idx, part_idx = expand_counts(-(-window_counts // max_windows))
    remaining = window_counts[run_idx] - part_idx * max_windows[run_idx]
    part_sizes = np.minimum(remaining, max_windows[run_idx])
    return run_idx, ends[run_idx] - (remaining - part_sizes), part_sizes


def _deduplicate_rows(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix in order of first occurrence, and each input row's index into them."""
    num_rows, width = strings.shape
    encoded = pa.Array.from_buffers(
        pa.binary(width), num_rows, [None, pa.py_buffer(strings.ravel())]
    ).dictionary_encode()
    distinct_rows = np.frombuffer(
        encoded.dictionary.buffers()[1] or b"",
        np.uint8,
        len(encoded.dictionary) * width,
    )
    return distinct_rows.reshape(-1, width), encoded.indices.to_numpy()


def _pack_messages(address: np.ndarray, sender: int, **columns: np.ndarray) -> pa.Table:
    order = address.argsort(kind="stable")
    addresses, counts = np.unique(address, return_counts=True)
    arrays = {
        name: pa.ListArray.from_arrays(counts_to_offsets(counts), values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {
            "address": addresses.astype(np.int32),
            "sender": np.full(len(counts), sender, np.int32),
            **arrays,
        }
    )


def _unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the messages and return each entry's sender, followed by its values in the named columns."""
    sizes = pc.list_value_length(messages[names[0]]).to_numpy()
    values = [pc.list_flatten(messages[name]).to_numpy() for name in names]
    return [np.repeat(messages["sender"].to_numpy(), sizes), *values]
