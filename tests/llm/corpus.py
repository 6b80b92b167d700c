"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.runtime import literal_table

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    accepted block contaminated content count failure_bits fingerprint component_id hash hit_words identity item_ids key
    lang_pred length licenses n_words offset pii row score sequence_id shard size slot words
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ko mi re sun al vé on is the"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, null and duplicate IDs, duplicate rows and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Two WORDS"),
        (
            905,
            "İstanbul ΣΑΣ straße é 😀 no break next\u0085line nul\x00byte 中文   " * 3,
        ),
        (906, generate_text(906, 30_000)),
        (907, "a" * 5000),
        (908, "ha " * 400),
        (909, generate_text(909, 70)),
        (909, generate_text(909, 70)),
        (909, generate_text(910, 70)),
        (None, generate_text(911, 70)),
        (None, None),
        (-5, generate_text(912, 70)),
        (2**62, generate_text(912, 70)),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns that collide with the operators' column names."""
    df = literal_table(spark, {"doc_id": "bigint", "text": "string"}, rows).coalesce(
        partitions
    )
    return df.withColumns(
        {name: lit("extra") for name in [*COLLIDING_COLUMN_NAMES, "dotted.name"]}
    )


def read_sample_rows(
    sample_dir: str, table: str = "documents", columns: tuple = ("doc_id", "text")
) -> list[tuple]:
    values = (
        pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def split_on_whitespace(text: str | None, lower_case: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower_case else {})
    )


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )
