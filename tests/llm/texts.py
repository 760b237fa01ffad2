"""Synthetic edge-case texts and DataFrames for tests."""

import random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  Words ",
    "It's 1,234.50 -- isn't it?\n\n\nThey'll   see.\r\n",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>c <|endoftext",
    "caf\xe9 cafe\u0301 \u0301alone \u0130stanbul \u039f\u0394\u039f\u03a3 \u03a3",
    "no\xa0break\xa0 wide\u3000 \u3000space\u2028 next\x85 line\u200b zero\u180e x\x1c y",
    "\u6f22\u5b57\u304b\u306a\u3002 \U0001f469\u200d\U0001f4bb \U0001e4d0\U0001e4d1 \0 nul\ufffd",
    "x" * 30_000,
    "123 ... !!!",
    "e.g., it's!'s 1.5,x\xe9. ?a;" + "1." * 20_000,
]

_FRAGMENTS = [
    *" \n\t\r'.aAsZ1\xe9\xa0\x85\u2003\u3000\u0301\u6f22",
    "  ",
    "'ll",
    "<|endoftext|>",
]
edge_case_text = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "ids",
        "block",
        "part",
        "n_tokens",
        "decoded",
        "start",
        "file",
        "range",
        "row",
    ),
    *(
        "score",
        "lang_pred",
        "n_words",
        "spans",
        "item_ids",
        "kept",
        "signature",
        "anchor",
        "node",
    ),
    *(
        "group",
        "size",
        "shard",
        "slot",
        "lane",
        "_lane",
        "_place",
        "replaced",
        "segment",
        "count",
    ),
)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "th er on an re he in ed nd"
) -> str:
    """Generate ``n_words`` space-separated words from random syllables."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Every odd text, a very long one, a repeated row and a row without an id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 60_000)], start=-3)
    )
    return [*rows, rows[6], (None, "a row without an id"), (2**62, "the last id")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMN_NAMES`` with the literal value ``extra``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    arrow_table = pa.table(
        columns, schema=pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return with_conflicting_columns(
        spark.createDataFrame(arrow_table).repartition(partitions)
    )
