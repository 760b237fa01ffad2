"""Tests for language identification, using held-out accuracy and per-text reference vectors."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from paykiln.llm import language, queries
from paykiln.llm.language import identify_language, keep_known_languages, learn_profiles
from tests.comparing import assert_rows_equal
from tests.llm.texts import documents, build_edge_case_rows, generate_text

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he",
    "bb": "sch ung ei \xfc ver",
    "cc": "\u043d\u0430 \u043e",
}


def labelled_rows() -> list[tuple]:
    rng = random.Random(7)
    return [
        (lang, generate_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]


def vectorize_text(text: str | None) -> np.ndarray:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        digest = hashlib.shake_128(f"0:{ord(letter)}".encode()).digest(
            language.DIMENSIONS // 8
        )
        return np.roll(
            1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * shift
        )

    letters = "".join(
        char.lower()[0] if char.isalpha() else "\0" for char in f" {text or ''} "
    )
    letters = re.sub("\0+", "\0", letters)
    vector = np.zeros(language.DIMENSIONS)
    for (first, second, third), count in Counter(
        zip(letters, letters[1:], letters[2:])
    ).items():
        vector += (
            count.bit_length()
            * encode_letter(first, 2)
            * encode_letter(second, 1)
            * encode_letter(third, 0)
        )
    return vector


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*labelled_rows(), (None, "unlabelled"), ("dd", None), ("dd", "123")]
    return learn_profiles(
        spark.createDataFrame(rows, "lang string, text string").repartition(3)
    )


def test_prototypes_equal_sum_of_training_vectors(profiles):
    assert profiles.languages == tuple(SYLLABLES)
    for lang, prototype in zip(profiles.languages, profiles.prototypes):
        assert (
            prototype
            == sum(
                vectorize_text(text) for label, text in labelled_rows() if label == lang
            )
        ).all()


def test_edge_case_rows_get_nearest_prototype_and_cosine_similarity(spark, profiles):
    rows = build_edge_case_rows() + [(doc_id, "a") for doc_id in range(100, 700)]
    expected = []
    for doc_id, text in rows:
        vector = vectorize_text(text)
        prototypes = profiles.prototypes
        if vector.any():
            projections = prototypes @ vector / np.linalg.norm(prototypes, axis=1)
            score = max(projections.max() / np.linalg.norm(vector), 0)
            expected.append(
                (
                    doc_id,
                    profiles.languages[projections.argmax()],
                    round(float(score), 9),
                )
            )
        else:
            expected.append((doc_id, "und", 0.0))
    predictions_df = identify_language(documents(spark, rows, partitions=1), profiles)
    assert_rows_equal(predictions_df.select("doc_id", "lang_pred", "score"), expected)


def test_drops_texts_without_letters_or_in_unknown_script(spark, profiles):
    rng = random.Random(8)
    texts = [
        generate_text(rng, 8, syllables)
        for syllables in (*SYLLABLES.values(), "\u304b \u306a \u3082")
    ]
    docs_df = documents(spark, list(enumerate([*texts, None, "", "12 34"])))
    filtered_df = keep_known_languages(docs_df, profiles)
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "extra") for doc_id in range(3)],
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_profiles = learn_profiles(
        spark.createDataFrame([("y", "same"), ("x", "same")], ["lang", "text"])
    )
    predictions_df = identify_language(documents(spark, [(1, "Same!")]), tied_profiles)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("x", 1.0)])


def test_empty_profiles_predict_undetermined(spark):
    empty_profiles = learn_profiles(documents(spark, []).withColumn("lang", lit("aa")))
    predictions_df = identify_language(
        documents(spark, [(1, "some words")]), empty_profiles
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_language(documents(spark, []), empty_profiles).collect() == []


def test_rejects_too_many_language_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    train_df = spark.range(3, numPartitions=3).selectExpr(
        "id AS lang", "'text' AS text"
    )
    with pytest.raises(ValueError, match="more than 2 different values"):
        learn_profiles(train_df)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    docs_pdf = (
        queries.read_table(spark, data_dir, "documents").toPandas().set_index("doc_id")
    )
    result_pdf = (
        queries.language_predictions(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.index
    ]
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (held_out_pdf.lang_pred == docs_pdf.lang[held_out_pdf.index]).mean() > 0.99
    assert result_pdf.score.between(0, 1).all()

    docs_pdf.loc[held_out_pdf.index, "lang"] = "wrong"
    docs_pdf.reset_index().to_parquet(tmp_path / "documents.parquet")
    rerun_pdf = (
        queries.language_predictions(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
    )
    assert rerun_pdf.sort_index().equals(result_pdf)
