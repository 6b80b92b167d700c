import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import language, queries
from farehouse.runtime import literal_table
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows

SYLLABLES = {
    "aa": "ta ko mi re sun al vé on is the",
    "bb": "grz by pf äu sch wy dz uh",
    "cc": "да ры ко мы ше ли",
}


def make_training_examples(spark, partitions=1):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    rows += [(None, "aa"), ("123", "letterless"), ("unlabelled text", None)]
    return literal_table(spark, {"text": "string", "lang": "string"}, rows).coalesce(
        partitions
    )


@pytest.fixture(scope="module")
def model(spark):
    return language.train(make_training_examples(spark))


def reference_text_vector(text, dimensions):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded_text = f" {' '.join(words)} "
    vector = np.zeros(dimensions)
    for trigram, count in Counter(
        padded_text[start : start + 3] for start in range(len(padded_text) - 2)
    ).items():
        signs = [
            1 - 2 * language.letter_vector(ord(letter), dimensions).astype(int)
            for letter in trigram
        ]
        vector += (
            math.ceil(math.sqrt(count))
            * np.roll(signs[0], 2)
            * np.roll(signs[1], 1)
            * signs[2]
        )
    return vector


def test_profiles_match_reference_implementation():
    many_trigrams = "".join(chr(0x4E00 + n * n % 4999) for n in range(5000))
    texts = [many_trigrams, "a", "?!", *(text or "" for _, text in edge_case_rows())]
    assert np.array_equal(
        language.compute_profiles(pa.array(texts), 96),
        [reference_text_vector(text, 96) for text in texts],
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert model.languages == list(SYLLABLES)
    assert np.array_equal(
        language.train(make_training_examples(spark, partitions=4)).prototypes,
        model.prototypes,
    )


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    rows = [
        (n, generate_text(100 + n, 15, syllables))
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    rows.append((3, generate_text(3, 200, "κα λη με ρα σου φι")))
    predictions = sorted(
        language.identify_language(documents(spark, rows), model)
        .select("doc_id", "lang_pred", "accepted")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:3]] == list(SYLLABLES)
    assert [row.accepted for row in predictions] == [True, True, True, False]


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions = language.identify_language(
        documents(spark, [*edge_case_rows(), (1, "12 + 34")]), model, keep_text=True
    ).collect()
    assert len(predictions) == len(edge_case_rows()) + 1
    for row in predictions:
        has_no_letters = not any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred == "und") == has_no_letters and 0 <= row.score <= (
            0 if has_no_letters else 1
        )
        assert row["dotted.name"] == "extra"


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = language.train(make_training_examples(spark).limit(0))
    assert (
        language.identify_language(documents(spark, [(1, "some text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, columns=("doc_id", "lang")))
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
