"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from farehouse.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    expand_counts,
    map_batches,
    to_byte_buffer,
    iter_text_blocks,
    sanitize_text,
)
from farehouse.llm.words import PRESERVE_CASE_TABLE, SPACE, Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORD_DELIMITER = "¬ "
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes whole texts with a tokenizer from the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, followed by the final end offset."""
        data, offsets = to_byte_buffer(
            pa.array(self._packed(texts.to_pylist()), pa.large_binary())
        )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _packed(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


class CachedWordEncoder(Encoder):
    """Caches token ids per word. Matches ``Encoder`` and is many times faster if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._known: dict[bytes, bytes] = {}
        self._divider = self.tokenizer.encode(
            _WORD_DELIMITER, add_special_tokens=False
        ).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_separate_punctuation(texts), PRESERVE_CASE_TABLE)
        distinct_words, inverse = words.distinct()
        packed_ids = list(map(self._known.get, distinct_words))
        for cache_misses in batched(
            (idx for idx, ids in enumerate(packed_ids) if ids is None), 512
        ):
            for idx, ids in zip(
                cache_misses,
                self._packed([distinct_words[idx].decode() for idx in cache_misses]),
                strict=True,
            ):
                packed_ids[idx] = ids
                if len(distinct_words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[distinct_words[idx]] = ids
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so keep the older half and evict the newer entries.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        data, offsets = to_byte_buffer(
            pa.array(packed_ids, pa.large_binary()).take(inverse)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.first] // TOKEN_ID_DTYPE.itemsize,
        )

    def _packed(self, texts: Sequence[str]) -> list[bytes]:
        """Encode the words as one delimited string for speed, or separately if any contains the delimiter token."""
        (joined,) = super()._packed([_WORD_DELIMITER.join(["", *texts, ""])])
        delimiter_idx = np.flatnonzero(
            np.isin(np.frombuffer(joined, TOKEN_ID_DTYPE), self._divider[-1:])
        )
        if len(delimiter_idx) != len(texts) + 1:
            return super()._packed(texts)
        starts = (delimiter_idx + 1) * TOKEN_ID_DTYPE.itemsize
        delimiter_bytes = len(self._divider) * TOKEN_ID_DTYPE.itemsize
        return [
            joined[start : next_start - delimiter_bytes]
            for start, next_start in pairwise(starts.tolist())
        ]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and a following period or comma, so the word reuses the same cache entry."""
    data, offsets = to_byte_buffer(texts)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    insert_positions = before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
    return to_binary_array(
        np.insert(data, insert_positions, SPACE),
        offsets + insert_positions.searchsorted(offsets),
    )


@lru_cache(maxsize=1)
def load_encoder(definition: str, by_word: bool) -> Encoder:
    """Load one encoder per Python worker, so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedWordEncoder(definition) if by_word else Encoder(definition)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    chunk_size: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split the ids into chunks of ``chunk_size``; the last may be shorter.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` offset in the document, its
    ``length``, and its ``ids`` as little-endian uint32 values. A null or empty text produces only ``eos_id``. Duplicate
    rows produce duplicate chunks, and other columns are ignored. The tokenizer file is read on the driver. Set
    ``by_word`` only for a tokenizer that discards whitespace and uses no context across whitespace or between a letter
    and a following period or comma.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block, texts in iter_text_blocks(batches):
            ids, offsets = load_encoder(definition.value, by_word).encode(texts)
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            doc_idx, chunk_idx = expand_counts(-(-token_counts // chunk_size))
            start = chunk_idx * chunk_size
            length = np.minimum(token_counts[doc_idx] - start, chunk_size)
            chunks = to_binary_array(
                ids, counts_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
            )
            yield block["doc_id"].take(doc_idx), chunk_idx, start, length, chunks

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
