"""Token counting with an Arrow UDF that returns only lengths, not token ids."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from paykiln.llm.arrays import BATCH_BYTES, rebatch_by_bytes, row_sums
from paykiln.llm.columns import map_column, broadcast_with_class, sanitized_text
from paykiln.llm.piece_models import cut_at_spaces, load_sentencepiece_model
from paykiln.llm.vocabulary import WordTable, cut_into_words, load_vocabulary


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text without added special tokens.

    A path ending in ``.model`` is loaded as SentencePiece, and any other as a ``tokenizers`` file.
    Input is rebatched by byte size and each text is split at safe boundaries, so the tokenizer
    receives small, evenly sized batches regardless of text length. Counts are cached per task to
    avoid re-encoding repeated words. No shuffle is required.

    Null or empty texts have zero tokens. Rows are counted independently, including duplicates.
    Other columns are preserved, and an existing ``n_tokens`` is overwritten. Empty input returns
    an empty DataFrame.
    """
    if str(tokenizer_path).endswith(".model"):
        tokenizer, split_texts = load_sentencepiece_model(tokenizer_path), cut_at_spaces
    else:
        tokenizer, split_texts = load_vocabulary(tokenizer_path), cut_into_words
    vocabulary = broadcast_with_class(docs.sparkSession, tokenizer)

    def token_counts(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        length_cache = WordTable(vocabulary.value.lengths)
        for texts in rebatch_by_bytes(stream, batch_bytes):
            words, offsets = split_texts(texts)
            yield pa.array(row_sums(length_cache.look_up(words).to_numpy(), offsets))

    return docs.withColumn(
        "n_tokens", map_column(sanitized_text(), token_counts, "bigint")
    )
