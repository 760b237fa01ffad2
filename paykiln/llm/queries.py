"""Queries that run each text operator on the full tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang) and ``benchmark.parquet``
(item_id, text). Tokenizer files are loaded from TOKENIZER_DIR. Queries that send texts to Python
workers lower the session's Arrow batch size if it is unset; see ``apply_text_defaults``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from paykiln.llm import bpe, quality
from paykiln.llm.columns import apply_text_defaults, sanitized_text
from paykiln.llm.decontamination import find_contamination
from paykiln.llm.language import identify_language, learn_profiles
from paykiln.llm.minhash import SimilarityConfig
from paykiln.llm.near_duplicates import near_duplicate_components
from paykiln.llm.pii import pseudonymize
from paykiln.llm.sharding import assign_shards
from paykiln.llm.token_counts import count_tokens
from paykiln.llm.token_files import read_tokens, write_tokens
from paykiln.llm.vocabulary import resolve_tokenizer_path
from paykiln.session import ensure_min_partitions
from paykiln.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
N_SHARDS = 16

SECRET_CONFIG_KEY = "spark.paykiln.pseudonyms.secret"
_PUBLIC_SECRET = "paykiln-trial"

_QUALITY_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_text_defaults(spark)
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and use a public trial secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can trace these pseudonyms back",
            SECRET_CONFIG_KEY,
        )
    return secret or _PUBLIC_SECRET


def round_trip(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and hashes of the ids and decoded text."""
    return bpe.encode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return hashes of both results."""
    return round_trip(_read_documents(spark, data_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 85% on three-word shingles)."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    return near_duplicate_components(_read_documents(spark, data_dir), similarity)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of replaced PII."""
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    n_replaced = size("replaced").cast("bigint")
    return docs.select("doc_id", "text", n_replaced.alias("n_replaced"), "replaced")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the held-out third."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_language(docs, learn_profiles(docs.where(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of sixteen shards of nearly equal byte size.

    Assignment is based on size rather than key, so there is no rule for adding a shard and
    ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and ``kept``."""
    docs = _read_documents(spark, data_dir)
    steps = quality.plan_cascade(docs, report=_QUALITY_COUNTS)
    results = quality.apply_cascade(docs, steps, _QUALITY_COUNTS)
    base_failed = quality.TOO_SHORT.rejects(
        results
    ) | quality.REPEATED_PASSAGES.rejects(results)
    return results.select(
        "doc_id", *_QUALITY_COUNTS, base_failed.alias("base_failed"), "kept"
    )


def token_store_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's location and checksum."""
    apply_text_defaults(spark)
    root = output or new_scratch_path(spark, "token-store")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        root,
    )
    return read_tokens(spark, root, with_ids=False)
