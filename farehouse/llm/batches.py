"""Helpers for running NumPy code over whole documents in size-bounded blocks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.runtime import ship_package

# Intermediate arrays are many times larger than their text, so Arrow batches are split into blocks.
# A document is never split.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 512

# A batch is copied several times between the JVM and Python, so Spark's 64 MB default uses a lot of memory per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * BLOCK_BYTES


def sanitize_text(column_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with the empty string."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        stop = min(stop, start + max_items) if max_items else stop
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield blocks of rows, each paired with its ``text`` column with nulls replaced by empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        for block_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), BLOCK_BYTES, BLOCK_ROWS
        ):
            yield batch[block_slice], texts[block_slice]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    columns: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its ``columns`` as lists, NumPy arrays or Arrow arrays.

    Sets an Arrow batch size limit on the session unless one is already configured.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_columns in work(batches):
            typed_columns = zip(output_columns, arrow_schema.types, strict=True)
            arrays = [
                values if isinstance(values, pa.Array) else pa.array(values, dtype)
                for values, dtype in typed_columns
            ]
            yield pa.record_batch(arrays, names=arrow_schema.names)

    return rows.mapInArrow(process_partition, schema)


def annotate_documents(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    columns: str,
    keep_text: bool,
) -> DataFrame:
    """Add the ``columns`` that ``compute`` derives from each block of texts, replacing any with the same names."""
    added_schema = StructType.fromDDL(columns)
    input_df = docs.drop(*added_schema.names).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    passthrough_indices = [
        index
        for index, name in enumerate(input_df.columns)
        if keep_text or name != "text"
    ]

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block, texts in iter_text_blocks(batches):
            yield [*block.select(passthrough_indices).columns, *compute(texts)]

    # `mapInArrow` resolves input columns by name, which fails for names that contain dots.
    renamed_df = input_df.toDF(
        *(
            name if name == "text" else f"column{index}"
            for index, name in enumerate(input_df.columns)
        )
    )
    return map_batches(
        renamed_df,
        annotate_batches,
        StructType(
            [*(input_df.schema[index] for index in passthrough_indices), *added_schema]
        ),
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )
