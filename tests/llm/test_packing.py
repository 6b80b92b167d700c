import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from farehouse.llm import packing, queries
from farehouse.llm.tokens import tokenize, resolve_tokenizer_path
from farehouse.runtime import literal_table
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows
from tests.support import assert_rows_equal, session_with_low_limits


def expected_chunks(rows, tokenizer, chunk_size):
    encoder = Tokenizer.from_file(resolve_tokenizer_path(tokenizer))
    for doc_id, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def pack_sequentially(lengths, capacity):
    """Return the sorted sequence loads from a reference implementation that packs one chunk at a time."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            loads[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def validate_sequence_loads(placements):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        assert [offset for offset, _ in chunks] == [
            0,
            *accumulate(length for _, length in chunks),
        ][:-1]
    return sorted(sum(chunks[-1]) for chunks in sequences.values())


@pytest.mark.parametrize(
    "tokenizer, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_encoding(spark, tokenizer, by_word):
    rows = [
        *edge_case_rows(),
        (1, "it 's\x1cit's <|endoftext|>x ́a ΟΔΟΣ Σ"),
        (2, "a " * 63),
        (3, "a " * 64),
    ]
    rows += [(4, "a ¬ b¬ é., it's. A.B,c"), (5, ".,a")]
    result_df = tokenize(
        documents(spark, rows), resolve_tokenizer_path(tokenizer), 1, 64, by_word
    )
    assert_rows_equal(result_df, list(expected_chunks(rows, tokenizer, 64)))


@pytest.mark.parametrize("seed", range(40))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 6, 30, 100])
    lengths = rng.choices(
        [rng.randint(1, capacity) // rng.randint(1, 3) or 1 for _ in range(12)], k=200
    )
    placements = [
        (
            run.first_sequence + n // run.each,
            run.offset + n % run.each * run.length,
            run.length,
        )
        for run in packing.PackingPlan(Counter(lengths), capacity).placements
        for n in range(run.stop - run.first)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert validate_sequence_loads(placements) == pack_sequentially(lengths, capacity)


def test_plan_stays_small_for_a_trillion_chunks():
    plan = packing.PackingPlan(
        {length: 10**12 // (length + 300) for length in range(1, 4097)}, 4096
    )
    assert len(plan.placements) < 50_000


def test_packs_all_chunks_with_skewed_lengths(either_way):
    rows = [
        *((n, generate_text(n % 4 and n, 1 + n % 4 * 5)) for n in range(120)),
        *edge_case_rows(),
    ]
    chunks = list(expected_chunks(rows, queries.TOKENIZER, 128))
    schema = {
        "doc_id": "bigint",
        "piece": "int",
        "offset": "bigint",
        "length": "bigint",
        "ids": "binary",
    }
    packed_df = packing.pack(literal_table(either_way, schema, chunks), 128)
    packed_rows = packed_df.collect()
    loads = validate_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == pack_sequentially([chunk[3] for chunk in chunks], 128)

    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    extracted_chunks = [
        (
            r.doc_id,
            r.piece,
            sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)],
        )
        for r in packed_rows
    ]
    assert Counter(extracted_chunks) == Counter(
        (doc_id, chunk_index, ids) for doc_id, chunk_index, _, _, ids in chunks
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_heavily_duplicated_chunk_is_spread_across_tasks(spark, doc_id):
    session = session_with_low_limits(spark, broadcastRows=1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [*[(doc_id, 0, 5)] * 600, *((n, 0, n) for n in range(1, 13))]
    packed_df = packing.pack(
        literal_table(
            session, dict.fromkeys(["doc_id", "piece", "length"], "bigint"), rows
        ),
        16,
    )
    packed_rows = packed_df.select(
        "sequence_id", "offset", "length", spark_partition_id().alias("task")
    ).collect()
    assert validate_sequence_loads(row[:3] for row in packed_rows) == pack_sequentially(
        [length for _, _, length in rows], 16
    )
    assert max(Counter(row.task for row in packed_rows).values()) < 450


def test_rejects_chunks_with_invalid_length(spark):
    schema = dict.fromkeys(["doc_id", "piece", "length"], "bigint")
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            literal_table(
                spark, schema, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )


def test_empty_table_produces_no_sequences(spark):
    assert queries.sequence_layout(documents(spark, [])).isEmpty()


def test_sample_data_packing_is_near_optimal(spark, sample_dir):
    result_df = queries.packed_pieces(spark, sample_dir)
    chunks = expected_chunks(read_sample_rows(sample_dir), queries.TOKENIZER, 4096)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    loads = validate_sequence_loads(
        result_df.select("sequence_id", "offset", "length").collect()
    )
    assert loads[-1] <= 4096 and len(loads) <= sum(loads) / 4096 + 2
