"""Tests for the corpus pipeline. The documents and the email address in them are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from paykiln.storage.scratch import materialize
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import documents, generate_text


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    items = [(1, "What is the answer to the one question that nobody may train on?")]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def labelled(spark, rows):
    return documents(spark, rows).withColumn("lang", when(col("doc_id") != 2, "aa"))


def test_each_stage_processes_previous_stage_output(spark, data_dir, library_ids):
    rng = random.Random(11)
    texts = {doc_id: generate_text(rng, 100) for doc_id in (1, 2, 3, 4, None)} | {
        5: generate_text(rng, 40_000)
    }
    texts[3] += " what is the ANSWER to the one question that nobody"
    texts[4] += " ann@mail.example.com"
    rows = [
        *texts.items(),
        (1, texts[1]),
        (6, texts[1] + " more"),
        (7, None),
        (8, ""),
        (9, "1 2"),
    ]
    docs_df, ids_per_stage = labelled(spark, rows), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        ids_per_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    assert ids_per_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6],
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 4, 5],
        [0, 1, 2, 4, 5],
    ]

    final_texts = dict(collect_rows(docs_df.select("doc_id", "text")))
    assert [
        doc_id for doc_id, text in final_texts.items() if text != texts[doc_id]
    ] == [4]
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    expected = [
        (doc_id, sha256(text.encode()).hexdigest(), library_ids(text))
        for doc_id, text in final_texts.items()
    ]
    assert_rows_equal(tokens_df.select("doc_id", "decoded_sha256", "ids"), expected)


def test_empty_table_passes_through_all_stages(spark, data_dir):
    labelled(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), [])
