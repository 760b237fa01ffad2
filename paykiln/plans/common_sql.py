"""Shared SQL fragments for the DuckDB reference queries. They favour readability over speed.

Queries that list columns derive them from the unpivoted cells, so they assume non-empty tables.
"""

from paykiln.functions.logical_types import SPARK_TYPES
from paykiln.layout import IDENTITY_ATTRIBUTES, IDENTITY_TYPES, LABEL, TRANSACTION_TYPES

DAY_INDEX_EXPR = "floor(TransactionDT / 86400)::SMALLINT"
HOUR_SLOT_EXPR = "((floor(TransactionDT / 3600)::BIGINT % 24 + 24) % 24)::TINYINT"

LABEL_TOTALS = (
    "count(isFraud) AS labelled_rows, count(*) FILTER (isFraud = 1) AS fraud_rows"
)
FRAUD_RATE = "fraud_rows / nullif(labelled_rows, 0) AS fraud_rate"

SOURCE_CTES = """
txn AS (
    SELECT *, 'train' AS dataset_split FROM train_transaction
    UNION ALL BY NAME SELECT *, 'test' AS dataset_split FROM test_transaction),
ident AS (
    SELECT *, 'train' AS dataset_split FROM train_identity
    UNION ALL BY NAME SELECT *, 'test' AS dataset_split FROM test_identity)"""

CELL_CTES = f"""{SOURCE_CTES},
all_columns AS (
    SELECT 'transaction' AS source_kind, column_name, column_type,
           row_number() OVER ()::INT AS column_no
    FROM (DESCRIBE train_transaction)
    UNION ALL
    SELECT 'identity', column_name, column_type, row_number() OVER ()::INT
    FROM (DESCRIBE train_identity)),
unpivoted AS (
    SELECT 'transaction' AS source_kind, * FROM (SELECT COLUMNS(*)::VARCHAR FROM txn)
    UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(* EXCLUDE dataset_split)))
    UNION ALL
    SELECT 'identity', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ident)
    UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(* EXCLUDE dataset_split)))),
cells AS (SELECT * FROM unpivoted JOIN all_columns USING (source_kind, column_name)),
numbers AS (SELECT *, try_cast(spelling AS DOUBLE) AS x FROM cells WHERE column_type != 'VARCHAR'),
texts AS (SELECT * FROM cells WHERE column_type = 'VARCHAR')"""

IS_NUMBER = r"""(
    regexp_full_match(spelling, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(spelling AS DOUBLE)), false))"""

IS_BOOLEAN = (
    "regexp_full_match(spelling, '[tT]([rR][uU][eE])?|[fF]([aA][lL][sS][eE])?')"
)

INFERRED_TYPE = f"""CASE
    WHEN bool_and(regexp_full_match(spelling, '[+-]?[0-9]+')
        AND try_cast(spelling AS BIGINT) IS NOT NULL) FILTER (spelling != '') THEN 'BIGINT'
    WHEN bool_and({IS_NUMBER}) FILTER (spelling != '') THEN 'DOUBLE'
    WHEN bool_and({IS_BOOLEAN}) FILTER (spelling != '') THEN 'BOOLEAN'
    ELSE 'VARCHAR' END"""


def narrowest_type_sql(value: str = "x") -> str:
    """Build a SQL aggregate that returns the name of the narrowest type that fits every value."""
    return f"""CASE
    WHEN count({value}) = 0 THEN 'ALL_NULL'
    WHEN bool_or({value} != floor({value}) OR abs({value}) >= 2.0 ** 63) THEN 'DOUBLE'
    WHEN min({value}) >= 0 AND max({value}) <= 255 THEN 'UTINYINT'
    WHEN min({value}) >= -32768 AND max({value}) <= 32767 THEN 'SMALLINT'
    WHEN min({value}) >= -2147483648 AND max({value}) <= 2147483647 THEN 'INTEGER'
    ELSE 'BIGINT' END"""


def declared(*columns: str) -> str:
    """Build a select list casting source columns to their declared types, with empty strings as null."""
    declared_types = TRANSACTION_TYPES | IDENTITY_TYPES
    exprs = {
        n: f"nullif({n}, '')" if declared_types[n] in ("VARCHAR", "BOOLEAN") else n
        for n in columns
    }
    return ", ".join(
        f"{exprs[name]}::{SPARK_TYPES[declared_types[name]]} AS {name}"
        for name in columns
    )


WAREHOUSE_CTES = f"""{SOURCE_CTES},
joined AS (
    SELECT txn.*, ident.TransactionID IS NOT NULL AS has_identity,
           ident.* EXCLUDE (TransactionID, dataset_split)
    FROM txn LEFT JOIN ident
        ON txn.dataset_split = ident.dataset_split AND txn.TransactionID = ident.TransactionID),
warehouse AS (
    SELECT {declared(*(name for name in TRANSACTION_TYPES if name != LABEL), LABEL)},
           dataset_split, has_identity, {declared(*IDENTITY_ATTRIBUTES)},
           {HOUR_SLOT_EXPR} AS hour_slot, {DAY_INDEX_EXPR} AS day_index
    FROM joined)"""
