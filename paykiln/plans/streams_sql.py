"""DuckDB reference SQL for the exact queries in ``streams`` after all input is processed."""

from paykiln.plans.common_sql import (
    CELL_CTES,
    DAY_INDEX_EXPR,
    FRAUD_RATE,
    HOUR_SLOT_EXPR,
    LABEL_TOTALS,
    SOURCE_CTES,
    WAREHOUSE_CTES,
    narrowest_type_sql,
)
from paykiln.plans.deliveries_sql import VALIDATED_LINE_CTES
from paykiln.plans.reports_sql import PAYMENT_CTES

STREAM_CSV_INGEST = f"""WITH {VALIDATED_LINE_CTES}
SELECT file_id, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS loaded_lines,
       count(*) FILTER (reason = 'header') AS header_faults,
       count(*) FILTER (reason = 'shape') AS shape_faults,
       count(*) FILTER (reason = 'value') AS value_faults,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line
FROM checked GROUP BY file_id"""

STREAM_REPEAT_FILTER = f"WITH {PAYMENT_CTES} SELECT * FROM payments"

STREAM_IDENTITY_JOIN = f"""WITH {WAREHOUSE_CTES}
SELECT dataset_split, TransactionID, TransactionDT, TransactionAmt, has_identity,
       DeviceType, DeviceInfo, id_31
FROM joined"""

STREAM_HOURLY_FRAUD_COUNTS = f"""WITH {SOURCE_CTES}
SELECT dataset_split, {DAY_INDEX_EXPR} AS day_index, {HOUR_SLOT_EXPR} AS hour_slot, count(*) AS row_count,
       {LABEL_TOTALS}, {FRAUD_RATE}, sum(TransactionAmt) AS amount_sum
FROM txn WHERE TransactionDT IS NOT NULL GROUP BY dataset_split, day_index, hour_slot"""

STREAM_TYPE_WIDENING = f"""WITH {CELL_CTES}
SELECT column_name, count(x) AS value_count, min(x) AS min_value, max(x) AS max_value,
       {narrowest_type_sql()} AS chosen_type
FROM numbers WHERE source_kind = 'transaction' GROUP BY column_name"""

STREAM_DAILY_GATES = f"""WITH {SOURCE_CTES},
known AS (SELECT DISTINCT dataset_split, TransactionID, true AS has_identity FROM ident)
SELECT dataset_split, {DAY_INDEX_EXPR} AS day_index, count(*) AS row_count, count(isFraud) AS labelled_rows,
       count(has_identity) AS matched_rows, matched_rows / row_count AS coverage,
       coverage > 0.2 AND coverage < 0.3 AS coverage_ok,
       bool_and((isFraud IS NOT NULL) = (dataset_split = 'train')) AS labels_ok
FROM txn LEFT JOIN known USING (dataset_split, TransactionID) GROUP BY dataset_split, day_index"""

STREAM_CARD_BURSTS = f"""WITH {PAYMENT_CTES},
gaps AS (
    SELECT *, TransactionDT - lag(TransactionDT) OVER (
        PARTITION BY dataset_split, card1 ORDER BY TransactionDT) AS gap
    FROM payments WHERE card1 IS NOT NULL AND TransactionDT IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (
        PARTITION BY dataset_split, card1 ORDER BY TransactionDT) AS burst
    FROM gaps)
SELECT dataset_split, card1, min(TransactionDT) AS first_offset, max(TransactionDT) AS last_offset,
       count(*) AS txn_count, sum(TransactionAmt) AS amount_sum
FROM numbered GROUP BY dataset_split, card1, burst HAVING txn_count >= 3"""
