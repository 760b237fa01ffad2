"""Change detection for deliveries that resend existing transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, desc, expr, struct

from paykiln.functions.sql_text import array_sql, text_literal
from paykiln.layout import (
    AMOUNT,
    KEY,
    LABEL,
    PAYMENT_KEY,
    SPLIT,
    TRANSACTION,
    TRANSACTION_TYPES,
)
from paykiln.operators.joins import deduplicate_by_key
from paykiln.operators.lines import (
    filter_valid_lines,
    extract_line_key,
    parse_valid_lines,
)
from paykiln.operators.narrowing import cast_columns
from paykiln.storage.scratch import materialize


def diff_resent_transactions(
    transactions: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    """Compare each resent payment's existing record with the latest valid line for its key.

    ``changed_columns`` lists the differing columns in schema order and is empty for an exact
    duplicate. Lines are deduplicated and filtered by key first, so only those compared are parsed.
    """
    keyed_lines = filter_valid_lines(validated_lines, TRANSACTION).withColumn(
        KEY, extract_line_key()
    )
    latest = deduplicate_by_key(
        keyed_lines, PAYMENT_KEY, desc("arrived_at"), desc("line_id")
    )
    existing_keys = transactions.select(*PAYMENT_KEY).distinct()
    resent = materialize(
        latest.join(existing_keys, list(PAYMENT_KEY), "left_semi"), "resent-lines"
    )

    def wrap_in_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*PAYMENT_KEY, struct("*").alias(alias))

    new_df = wrap_in_struct(
        parse_valid_lines(resent, TRANSACTION, SPLIT, "line_id"), "new"
    )
    affected = transactions.join(
        resent.select(*PAYMENT_KEY), list(PAYMENT_KEY), "left_semi"
    )
    old_df = deduplicate_by_key(
        wrap_in_struct(cast_columns(affected, TRANSACTION_TYPES), "old"), PAYMENT_KEY
    )
    changed_columns_sql = array_sql(
        f"IF(old.{name} <=> new.{name}, NULL, {text_literal(name)})"
        for name in TRANSACTION_TYPES
    )
    return old_df.join(new_df, list(PAYMENT_KEY)).select(
        *PAYMENT_KEY,
        "new.line_id",
        array_join(expr(changed_columns_sql), ",").alias("changed_columns"),
        *(col(f"{side}.{AMOUNT}").alias(f"{side}_amount") for side in ("old", "new")),
        *(col(f"{side}.{LABEL}").alias(f"{side}_label") for side in ("old", "new")),
    )
