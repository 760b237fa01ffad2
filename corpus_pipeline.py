"""Corpus pipeline: language filtering, deduplication, decontamination, PII masking, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and
processes the previous stage's output. Every stage except the last preserves its input columns,
whatever their names, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paykiln.llm.columns import apply_text_defaults
from paykiln.llm.decontamination import drop_contaminated
from paykiln.llm.language import keep_known_languages, learn_profiles
from paykiln.llm.near_duplicates import drop_near_duplicates
from paykiln.llm.pii import pseudonymized_text
from paykiln.llm.queries import get_pseudonym_secret, read_table, round_trip
from paykiln.session import ensure_min_partitions
from paykiln.storage.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn language profiles from labelled documents and drop texts that match no profile.

    Texts that are null, empty or have no letters are dropped, as are all rows if no document has
    a ``lang``. Unlabelled documents and duplicate rows are evaluated like any other row.
    """
    apply_text_defaults(spark)
    docs = ensure_min_partitions(docs)
    return keep_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents sharing 80% of their five-word shingles; keep each cluster's smallest id.

    Duplicate rows are reduced to one copy. Rows with no words or no id are kept.
    """
    apply_text_defaults(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item, since the answer often appears nearby.

    Null and empty texts never match and are kept. Duplicate rows are treated identically.
    """
    apply_text_defaults(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and secrets, preserving all rows and the length of each text."""
    return docs.withColumn(
        "text", pseudonymized_text(col("text"), get_pseudonym_secret(spark))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and decoded text. Null text is treated as empty."""
    apply_text_defaults(spark)
    return round_trip(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymize_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
