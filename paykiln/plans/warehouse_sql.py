"""DuckDB reference SQL for the queries in ``warehouse``."""

from paykiln.layout import IDENTITY_ATTRIBUTES, NUMBERED_IDENTITY_TYPES
from paykiln.plans.common_sql import (
    CELL_CTES,
    DAY_INDEX_EXPR,
    HOUR_SLOT_EXPR,
    SOURCE_CTES,
    WAREHOUSE_CTES,
)
from paykiln.plans.deliveries_sql import VALID_IDENTITY_LINE_CTES, VALID_LINE_CTES

ALIGN_LABEL = f"""WITH {SOURCE_CTES}
SELECT * EXCLUDE (isFraud, dataset_split), isFraud::SMALLINT AS isFraud FROM txn"""

TAG_SPLIT = f"WITH {SOURCE_CTES} SELECT dataset_split, TransactionID FROM txn"

MATCH_FLAG = f"WITH {WAREHOUSE_CTES} SELECT dataset_split, TransactionID, has_identity FROM joined"

LEFT_ENRICH = f"WITH {WAREHOUSE_CTES} SELECT * FROM joined"

UNION_SPLITS = "SELECT * FROM train_identity UNION ALL SELECT * FROM test_identity"

UNION_MISSING_COLUMNS = f"WITH {SOURCE_CTES} SELECT * EXCLUDE dataset_split FROM txn"

RELATIVE_TIME_FEATURES = f"""WITH {SOURCE_CTES}
SELECT dataset_split, TransactionID, TransactionDT, {HOUR_SLOT_EXPR} AS hour_slot, {DAY_INDEX_EXPR} AS day_index
FROM txn"""

HOUR_SLOT = f"WITH {SOURCE_CTES} SELECT dataset_split, TransactionID, {HOUR_SLOT_EXPR} AS hour_slot FROM txn"

DAY_INDEX = f"WITH {SOURCE_CTES} SELECT dataset_split, TransactionID, {DAY_INDEX_EXPR} AS day_index FROM txn"

TABLE_REPLACE = f"WITH {WAREHOUSE_CTES} SELECT * FROM warehouse"

SPLIT_COUNTS = f"""WITH {WAREHOUSE_CTES}
SELECT dataset_split, count(*) AS row_count FROM joined GROUP BY dataset_split"""

LABEL_COUNTS = f"""WITH {WAREHOUSE_CTES}
SELECT count(*) AS row_count, count(isFraud) AS labelled_rows,
       count(*) FILTER (isFraud IS NULL) AS unlabelled_rows
FROM joined"""

MATCH_COVERAGE = f"""WITH {WAREHOUSE_CTES}
SELECT count(*) FILTER (has_identity) / nullif(count(*), 0) AS coverage FROM joined"""

SOURCE_COVERAGE = f"""WITH {SOURCE_CTES},
kinds AS (SELECT true AS is_payment FROM txn UNION ALL SELECT false FROM ident)
SELECT count(*) FILTER (NOT is_payment) AS identity_rows, count(*) FILTER (is_payment) AS txn_rows,
       identity_rows / nullif(txn_rows, 0) AS coverage
FROM kinds"""

IDENTITY_COVERAGE = f"""WITH {WAREHOUSE_CTES},
counts AS (
    SELECT part AS dataset_split,
        (SELECT count(*) FROM txn t WHERE part IN (t.dataset_split, 'all')) AS txn_rows,
        (SELECT count(*) FROM ident i WHERE part IN (i.dataset_split, 'all')) AS identity_rows,
        (SELECT count(*) FROM joined j WHERE part IN (j.dataset_split, 'all')) AS joined_rows,
        (SELECT count(*) FROM joined j WHERE part IN (j.dataset_split, 'all') AND has_identity)
            AS matched_rows
    FROM (VALUES ('train'), ('test'), ('all')) parts(part))
SELECT dataset_split, txn_rows, identity_rows,
       identity_rows / nullif(txn_rows, 0) AS source_coverage,
       joined_rows, matched_rows, matched_rows / nullif(joined_rows, 0) AS match_coverage
FROM counts"""

JOIN_KEY_AUDIT = f"""WITH {SOURCE_CTES},
payments AS (SELECT dataset_split, TransactionID, count(*) AS n FROM txn GROUP BY ALL),
records AS (
    SELECT dataset_split, TransactionID, count(*) AS m, count(DISTINCT ident) AS versions
    FROM ident GROUP BY ALL),
audit AS (
    SELECT dataset_split, TransactionID,
           coalesce(n, 0) AS txn_rows, coalesce(m, 0) AS identity_rows,
           coalesce(versions, 0) AS identity_versions
    FROM payments FULL JOIN records USING (dataset_split, TransactionID))
SELECT audit.*, other.n IS NOT NULL AS in_other_split
FROM audit LEFT JOIN payments other
    ON other.TransactionID = audit.TransactionID AND other.dataset_split != audit.dataset_split
WHERE txn_rows != 1 OR identity_rows > 1 OR in_other_split"""

WAREHOUSE_VERIFY = f"""WITH {WAREHOUSE_CTES},
expectations(expectation, train, test) AS (
    SELECT 'source', count(*) FILTER (dataset_split = 'train'),
           count(*) FILTER (dataset_split = 'test')
    FROM txn
    UNION ALL SELECT 'preset', 590540, 506691),
checks AS (
    SELECT expectation, unnest([1, 2, 3, 4, 5]) AS check_no,
        unnest(['train_rows', 'test_rows', 'labelled_rows', 'unlabelled_rows', 'identity_coverage'])
            AS check_name,
        unnest([train, test, train, test, NULL]) AS expected,
        unnest((SELECT [
            count(*) FILTER (dataset_split = 'train'), count(*) FILTER (dataset_split = 'test'),
            count(isFraud), count(*) FILTER (isFraud IS NULL),
            count(*) FILTER (has_identity) / nullif(count(*), 0)] FROM joined)) AS actual
    FROM expectations),
judged AS (
    SELECT *, coalesce(CASE WHEN check_no = 5 THEN actual > 0.2 AND actual < 0.3
                            ELSE actual = expected AND actual != 0 END, false) AS passed
    FROM checks)
SELECT *, check_no IS NOT DISTINCT FROM
          min(check_no) FILTER (NOT passed) OVER (PARTITION BY expectation) AS first_failure
FROM judged"""

VERIFY_WAREHOUSE = f"SELECT * FROM ({WAREHOUSE_VERIFY}) WHERE expectation = 'source'"

WAREHOUSE_RECONCILIATION = f"""WITH {CELL_CTES},
in_source AS (
    SELECT dataset_split, source_kind, column_name, count(nullif(spelling, '')) AS source_values
    FROM cells WHERE (dataset_split, column_name) != ('test', 'isFraud') GROUP BY ALL),
in_store AS (
    SELECT * FROM (
        WITH {WAREHOUSE_CTES}
        SELECT dataset_split, count(*) FILTER (has_identity) AS identity_key,
               count(COLUMNS(* EXCLUDE dataset_split))
        FROM warehouse GROUP BY dataset_split)
    UNPIVOT (stored_values FOR stored_as IN (COLUMNS(* EXCLUDE dataset_split))))
SELECT in_source.*, stored_values, stored_values - source_values AS difference
FROM in_source JOIN in_store USING (dataset_split)
WHERE stored_as = CASE WHEN (source_kind, column_name) = ('identity', 'TransactionID')
                       THEN 'identity_key' ELSE column_name END"""

_IDENTITY_MERGE_COLUMNS = ", ".join(
    f"CASE WHEN line_id IS NULL THEN warehouse.{name} ELSE winners.{name} END AS {name}"
    for name in IDENTITY_ATTRIBUTES
)

LATE_IDENTITY_MERGE = f"""WITH {WAREHOUSE_CTES}, {VALID_IDENTITY_LINE_CTES},
winners AS (
    SELECT * FROM identity_lines
    QUALIFY row_number() OVER (
        PARTITION BY dataset_split, TransactionID ORDER BY arrived_at DESC, line_id DESC) = 1)
SELECT dataset_split, TransactionID, has_identity OR line_id IS NOT NULL AS has_identity,
       {_IDENTITY_MERGE_COLUMNS}, line_id
FROM warehouse LEFT JOIN winners USING (dataset_split, TransactionID)"""


def _numbered_columns_array_sql(prefix: str, *numbers: int) -> str:
    return f"[{', '.join(f'{prefix}{number}' for number in numbers)}]"


def _identity_columns_array_sql(*sql_types: str) -> str:
    return f"[{', '.join(name for name, sql_type in NUMBERED_IDENTITY_TYPES.items() if sql_type in sql_types)}]"


_PACKED_COLUMNS = f"""
    TransactionID, TransactionDT, TransactionAmt, ProductCD, card1, card2, card3, card4, card5,
    card6, addr1, addr2, dist1, dist2, P_emaildomain, R_emaildomain,
    {_numbered_columns_array_sql("C", *range(1, 15))} AS c_values, {_numbered_columns_array_sql("D", *range(1, 16))} AS d_values,
    {_numbered_columns_array_sql("M", 1, 2, 3, *range(5, 10))} AS m_flags, M4,
    {_numbered_columns_array_sql("V", *range(1, 340))} AS v_values, isFraud, dataset_split, has_identity,
    {_identity_columns_array_sql("UTINYINT", "SMALLINT", "INTEGER", "DOUBLE")} AS id_numbers,
    {_identity_columns_array_sql("VARCHAR")} AS id_texts, {_identity_columns_array_sql("BOOLEAN")} AS id_flags,
    DeviceType, DeviceInfo, {HOUR_SLOT_EXPR} AS hour_slot, {DAY_INDEX_EXPR} AS day_index"""

_IDENTITY_ATTRIBUTE_COLUMNS = ", ".join(IDENTITY_ATTRIBUTES)

TRANSACTION_CORRECTION_MERGE = f"""WITH {WAREHOUSE_CTES}, {VALID_LINE_CTES},
winners AS (
    SELECT * FROM transaction_lines
    QUALIFY row_number() OVER (
        PARTITION BY dataset_split, TransactionID ORDER BY arrived_at DESC, line_id DESC) = 1)
SELECT {_PACKED_COLUMNS}, line_id FROM (
    SELECT * FROM warehouse ANTI JOIN winners USING (dataset_split, TransactionID)
    UNION ALL BY NAME
    SELECT winners.*, has_identity, {_IDENTITY_ATTRIBUTE_COLUMNS}
    FROM winners JOIN warehouse USING (dataset_split, TransactionID))"""

NEW_TRANSACTION_APPEND = f"""WITH {WAREHOUSE_CTES}, {VALID_LINE_CTES},
firsts AS (
    SELECT * FROM transaction_lines ANTI JOIN txn USING (dataset_split, TransactionID)
    WHERE TransactionID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_split, TransactionID ORDER BY arrived_at, line_id) = 1),
records AS (
    SELECT delivery_id, dataset_split, TransactionID, line_id AS identity_line_id, {_IDENTITY_ATTRIBUTE_COLUMNS}
    FROM identity_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY delivery_id, dataset_split, TransactionID))
SELECT {_PACKED_COLUMNS}, line_id, identity_line_id FROM (
    SELECT * FROM warehouse
    UNION ALL BY NAME
    SELECT *, identity_line_id IS NOT NULL AS has_identity
    FROM firsts LEFT JOIN records USING (delivery_id, dataset_split, TransactionID))"""

_VIEWS = {
    "t": f"WITH {SOURCE_CTES} SELECT * EXCLUDE dataset_split FROM txn",
    "ident": UNION_SPLITS,
    "txn": TABLE_REPLACE,
}

WAREHOUSE_SQL_VIEWS = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, column_name, column_no,
        replace(replace(lower(column_type), 'integer', 'int'), 'varchar', 'string') AS sql_type,
        row_count, value_count
    FROM (SELECT *, row_number() OVER ()::INT AS column_no FROM (DESCRIBE {query}))
    JOIN (FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
          UNPIVOT (value_count FOR column_name IN (COLUMNS(* EXCLUDE row_count))))
    USING (column_name)""" for view, query in _VIEWS.items()
)
