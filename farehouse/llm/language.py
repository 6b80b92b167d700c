"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram's vector binds its letters: their vectors are rotated by
position and multiplied. A text's profile bundles (sums) its trigram vectors, and a language's prototype bundles the
profiles of its training examples. A text is assigned the language whose prototype has the highest cosine similarity to
its profile.

A trigram that occurs n times in a text has weight ceil(sqrt(n)), so that a repeated word cannot dominate the profile.
All sums are integers, which makes the model independent of how the rows are partitioned.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.llm.batches import (
    annotate_documents,
    counts_to_offsets,
    map_batches,
    iter_text_blocks,
    sanitize_text,
)

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are collected to the driver and broadcast. More labels than this likely means the label column is wrong.
MAX_LANGUAGES = 1000
_TOO_MANY_LANGUAGES_MESSAGE = (
    f"The examples have more than {MAX_LANGUAGES} different languages"
)

# The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions). Every threshold is at
# least this many standard deviations above zero.
MIN_Z_SCORE = 4

# Number of size buckets, and the minimum number of examples needed to calibrate one. A text's size bucket is the bit
# length of its distinct trigram count.
_SIZES, _FEWEST_EXAMPLES = 64, 20

_WORD_SEPARATOR = ord(" ")
_CODE_POINT_BITS = 21
_CHARACTERS_AT_ONCE = 1 << 16
_TRIGRAMS_AT_ONCE = 2048


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, each with a row in ``prototypes`` and a row of ``thresholds`` indexed by size bucket."""

    languages: Sequence[str]
    prototypes: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's language, its cosine similarity, and whether that meets its size bucket's threshold."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        profiles, size_buckets = _compute_profiles_and_sizes(
            texts, self.prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        similarities = profiles @ self.prototypes.T / np.maximum(norm_products, 1)
        best_matches = zip(similarities.argmax(axis=1), norms, strict=True)
        scores = similarities.max(axis=1).clip(0, 1)
        labels = [
            self.languages[label_id] if norm else UNDETERMINED
            for label_id, norm in best_matches
        ]
        return (
            labels,
            scores,
            scores >= self.thresholds[similarities.argmax(axis=1), size_buckets],
        )


def train(examples_df: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Learn a prototype for each ``lang`` from the ``text`` column. Rows with no label or no letters are ignored.

    The model accepts any score clearly above chance until ``calibrate`` raises its thresholds.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        sums = defaultdict(int)
        for block, texts in iter_text_blocks(batches):
            labels = block["lang"].dictionary_encode()
            label_mask = (
                labels.indices.to_numpy() == np.arange(len(labels.dictionary))[:, None]
            )
            for label, vector in zip(
                labels.dictionary.to_pylist(),
                compute_profiles(texts, dimensions, label_mask),
                strict=True,
            ):
                if vector.any():
                    sums[label] += vector.astype(np.int64)
            if len(sums) > MAX_LANGUAGES:
                raise ValueError(_TOO_MANY_LANGUAGES_MESSAGE)
        yield [list(sums), list(sums.values())]

    partial_sums_df = map_batches(
        _select_labeled_examples(examples_df),
        sum_profiles,
        "lang string, vector array<bigint>",
    )
    totals_df = (
        partial_sums_df.selectExpr("lang", "posexplode(vector) AS (place, value)")
        .groupBy("lang", "place")
        .sum("value")
    )
    vectors_df = totals_df.groupBy("lang").agg(
        expr("sort_array(collect_list(struct(place, `sum(value)` AS v))).v")
    )
    rows = sorted(vectors_df.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(_TOO_MANY_LANGUAGES_MESSAGE)
    prototypes = np.array([vector for _, vector in rows], np.float64).reshape(
        len(rows), dimensions
    )
    thresholds = np.full((len(rows), _SIZES), MIN_Z_SCORE / np.sqrt(dimensions))
    return LanguageModel([label for label, _ in rows], prototypes, thresholds)


def calibrate(examples_df: DataFrame, model: LanguageModel) -> LanguageModel:
    """Calibrate the threshold for each language and size bucket. ``examples_df`` must be the full training set.

    Any long text in a known alphabet scores above chance, but a text in a known language scores much higher. Each
    example is scored leave-one-out, against its prototype minus its own profile. The threshold is the midpoint between
    chance and the 1st percentile score. A bucket with too few examples inherits the next smaller bucket's threshold.
    """
    broadcast_model = examples_df.sparkSession.sparkContext.broadcast(model)
    dimensions = model.prototypes.shape[1]
    label_to_id = {label: label_id for label_id, label in enumerate(model.languages)}

    def score_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block, texts in iter_text_blocks(batches):
            label_ids = [label_to_id[label] for label in block["lang"].to_pylist()]
            profiles, size_buckets = _compute_profiles_and_sizes(texts, dimensions)
            leave_one_out = broadcast_model.value.prototypes[label_ids] - profiles
            norm_products = np.linalg.norm(profiles, axis=1) * np.linalg.norm(
                leave_one_out, axis=1
            )
            yield label_ids, size_buckets, np.einsum(
                "ij,ij->i", profiles, leave_one_out
            ) / np.maximum(norm_products, 1)

    labeled_df = _select_labeled_examples(examples_df).filter(
        col("lang").isin(list(label_to_id))
    )
    scores_df = map_batches(
        labeled_df, score_examples, "number int, size int, score double"
    ).filter("size > 0")
    # An exact percentile keeps a count for each distinct value, so rounding bounds its memory usage.
    stats_df = scores_df.groupBy("number", "size").agg(
        expr("percentile(round(score, 2), 0.01)"), F.count("*")
    )
    min_threshold = MIN_Z_SCORE / np.sqrt(dimensions)
    thresholds = np.full_like(model.thresholds, min_threshold)
    for label_id, size_bucket, p1_score, count in sorted(stats_df.collect()):
        if count >= _FEWEST_EXAMPLES:
            thresholds[label_id, size_bucket:] = max(
                min_threshold, (min_threshold + p1_score) / 2
            )
    return replace(model, thresholds=thresholds)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, keep_text: bool = False
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and whether the text is ``accepted`` as being in that language.

    Only ``text`` is read and no rows are dropped; existing columns with these three names are replaced. A text that is
    null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties go to the first
    label in sort order.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, accepted boolean"
    return annotate_documents(
        docs_df, lambda texts: broadcast_model.value.predict(texts), schema, keep_text
    )


def compute_profiles(
    texts: pa.Array, dimensions: int, group_mask: np.ndarray | None = None
) -> np.ndarray:
    """Return each text's profile, or each group's summed profile if given a (groups x texts) ``group_mask``."""
    return _bundle_trigrams(_count_trigrams(texts), len(texts), dimensions, group_mask)


def _select_labeled_examples(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )


def _compute_profiles_and_sizes(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = _count_trigrams(texts)
    _, size_buckets = np.frexp(
        np.bincount(counts["owner"].to_numpy(), minlength=len(texts))
    )
    return _bundle_trigrams(counts, len(texts), dimensions), size_buckets


def _bundle_trigrams(
    counts: pa.Table,
    num_texts: int,
    dimensions: int,
    group_mask: np.ndarray | None = None,
) -> np.ndarray:
    encoded = counts["trigram"].combine_chunks().dictionary_encode()
    unique_trigrams = encoded.dictionary.to_numpy()
    trigram_ids = encoded.indices.to_numpy()
    text_ids = counts["owner"].to_numpy()
    damped_counts = np.ceil(np.sqrt(counts["count"].to_numpy()))
    profiles = np.zeros(
        (num_texts if group_mask is None else len(group_mask), dimensions)
    )
    for start in range(0, len(unique_trigrams), _TRIGRAMS_AT_ONCE):
        chunk = unique_trigrams[start : start + _TRIGRAMS_AT_ONCE]
        chunk_rows = np.flatnonzero(
            (trigram_ids >= start) & (trigram_ids < start + len(chunk))
        )
        weights = np.zeros((num_texts, len(chunk)), np.float32)
        weights[text_ids[chunk_rows], trigram_ids[chunk_rows] - start] = damped_counts[
            chunk_rows
        ]
        weights = (
            weights if group_mask is None else group_mask.astype(np.float32) @ weights
        )
        profiles += weights.sum(axis=1, keepdims=True) - 2 * (
            weights @ _bind_trigrams(chunk, dimensions).astype(np.float32)
        )
    return profiles


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's vector as bits (0 for +1, 1 for -1). It is hash-derived, so no fixed alphabet is needed."""
    digest = hashlib.shake_128(code_point.to_bytes(4)).digest(-(-dimensions // 8))
    return np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions)


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the trigram vectors as bits. In this encoding, element-wise multiplication is XOR."""
    codes = np.stack(
        [
            trigrams >> (_CODE_POINT_BITS * i) & ((1 << _CODE_POINT_BITS) - 1)
            for i in range(3)
        ]
    )
    letters, letter_ids = np.unique(codes, return_inverse=True)
    vectors = np.stack(
        [letter_vector(letter, dimensions) for letter in letters.tolist()]
    )
    last, middle, first = letter_ids.reshape(codes.shape)
    return (
        np.roll(vectors, 2, axis=1)[first]
        ^ np.roll(vectors, 1, axis=1)[middle]
        ^ vectors[last]
    )


def _count_trigrams(texts: pa.Array) -> pa.Table:
    """Return the ``count`` of each ``trigram`` per text index (``owner``). Long texts are processed in chunks."""
    chunk_counts = []
    for codes, text_ids in _iter_letter_chunks(texts):
        same_text = text_ids[2:] == text_ids[:-2]
        trigrams = (
            codes[:-2] << 2 * _CODE_POINT_BITS
            | codes[1:-1] << _CODE_POINT_BITS
            | codes[2:]
        )[same_text]
        encoded = pa.array(trigrams).dictionary_encode()
        keys, counts = np.unique(
            encoded.indices.to_numpy() * len(texts) + text_ids[2:][same_text],
            return_counts=True,
        )
        trigram_ids, key_text_ids = np.divmod(keys, len(texts))
        chunk_counts.append(
            pa.table(
                {
                    "owner": key_text_ids,
                    "trigram": encoded.dictionary.take(trigram_ids),
                    "count": counts,
                }
            )
        )
    totals = (
        pa.concat_tables(chunk_counts)
        .group_by(["owner", "trigram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"})


def _iter_letter_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of lower-cased code points and their text indices, overlapping by two characters.

    Each run of non-letters within a text is collapsed into a single separator.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = counts_to_offsets([len(text) for text in padded])
    codes = np.empty(0, np.int64)
    text_ids = np.empty(0, np.int32)
    for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
        code_points = np.frombuffer(
            joined[start : start + _CHARACTERS_AT_ONCE].encode("utf-32-le"), np.uint32
        )
        translation_table = np.full(code_points.max() + 1, _WORD_SEPARATOR, np.int64)
        letters = [
            point
            for point in np.flatnonzero(np.bincount(code_points)).tolist()
            if chr(point).isalpha()
        ]
        translation_table[letters] = letters
        chars_per_text = np.diff(offsets.clip(start, start + len(code_points)))
        codes = np.append(codes[-2:], translation_table[code_points])
        text_ids = np.append(
            text_ids[-2:],
            np.repeat(np.arange(len(padded), dtype=np.int32), chars_per_text),
        )

        is_letter = codes != _WORD_SEPARATOR
        keep_mask = np.append(
            True, is_letter[1:] | is_letter[:-1] | (text_ids[1:] != text_ids[:-1])
        )
        codes = codes[keep_mask]
        text_ids = text_ids[keep_mask]
        yield codes, text_ids
