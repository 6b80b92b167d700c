"""Predefined ``job(spark, data_dir)`` jobs. Each runs an operator on a full table and returns a summary row per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lower, lpad

from farehouse.llm import (
    decontamination,
    language,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    substrings,
    warc,
)
from farehouse.llm.batches import sanitize_text
from farehouse.llm.license_texts import KEY_PHRASES
from farehouse.llm.pii_labelers import BASE_KINDS
from farehouse.llm.tables import read_benchmark, read_documents, read_pages
from farehouse.llm.tokens import tokenize, resolve_tokenizer_path
from farehouse.runtime import create_scratch_folder

NUM_SHARDS = 24
SEQUENCE_LENGTH = 4096
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality ledger, and return each document's metrics and results under the base and latest policies."""
    ledger_df = quality.write_ledger(
        _read_texts(spark, data_dir),
        f"{create_scratch_folder(spark, 'quality')}/ledger",
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = quality.BASE_POLICY.rejects().alias("base_failed")
    return quality.apply_policy(ledger_df).select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on 75% of the documents and predict for all, flagging the held-out 25%."""
    held_out = expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    model = language.train(read_documents(spark, data_dir).filter(~held_out))
    return language.identify_language(
        _read_texts(spark, data_dir).withColumn("held_out", held_out), model
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarise the removed and remaining text."""
    return substrings.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups_df = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark, and summarise the matching items."""
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch storage, read it back, and return the record metadata."""
    archive_dir = create_scratch_folder(spark, "warc")
    records_df = warc.read_records(
        warc.write_archive(read_pages(spark, data_dir), archive_dir), archive_dir
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions, detected licenses, and highest template coverage."""
    scanned_df = licenses.scan_licenses(_read_texts(spark, data_dir))
    return scanned_df.withColumn(
        "base", F.filter("licenses", lambda span: span.template < len(KEY_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.coverage), 0D) AS score",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = crc32(sanitize_text()).alias("text_crc32")
    return sharding.assign_shards(
        _read_texts(spark, data_dir), NUM_SHARDS, carry=[checksum]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, and pack their chunks into sequences of 4,096 tokens."""
    return sequence_layout(_read_texts(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the PII model on the corpus, and return each document's spans as ``kind:start:end``."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = _read_texts(spark, data_dir)
    pii_df = pii.find_pii(docs, pii.train(docs)).withColumn(
        "base", F.filter("pii", lambda span: span.is_base)
    )
    count_exprs = [
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    ]
    span_exprs = (
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('pii')} AS spans",
    )
    return pii_df.selectExpr("doc_id", *count_exprs, *span_exprs)


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return packing.pack(
        _pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the rows of ``sequence_layout`` with each chunk's token ``ids`` included."""
    return packing.pack(
        _pieces(docs).withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by ``sequence_layout``, each with its token ids and document start offsets."""
    return packing.assemble_sequences(packing.pack(_pieces(docs), SEQUENCE_LENGTH))


def _pieces(docs: DataFrame) -> DataFrame:
    return tokenize(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LENGTH, by_word=True
    )
