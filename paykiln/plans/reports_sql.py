"""DuckDB reference SQL for the exact queries in ``reports``."""

from paykiln.plans.common_sql import (
    DAY_INDEX_EXPR,
    FRAUD_RATE,
    HOUR_SLOT_EXPR,
    LABEL_TOTALS,
    SOURCE_CTES,
    WAREHOUSE_CTES,
)

_LABELLED_CTE = (
    "labelled AS (SELECT * FROM train_transaction WHERE isFraud IS NOT NULL)"
)

PAYMENT_CTES = f"""{SOURCE_CTES},
payments AS (
    SELECT DISTINCT dataset_split, TransactionID, TransactionDT, TransactionAmt, card1, isFraud
    FROM txn)"""

SPLIT_LABEL_COUNTS = f"""WITH {SOURCE_CTES}
SELECT coalesce(dataset_split, 'all') AS dataset_split, count(*) AS row_count,
       count(isFraud) AS labelled_rows, row_count - labelled_rows AS unlabelled_rows,
       count(*) FILTER (isFraud = 1) AS fraud_rows, {FRAUD_RATE}
FROM txn GROUP BY ROLLUP (txn.dataset_split)"""

FRAUD_RATE_BY_HOUR = f"""WITH {_LABELLED_CTE}
SELECT {HOUR_SLOT_EXPR} AS hour_slot, {LABEL_TOTALS}, {FRAUD_RATE}
FROM labelled WHERE TransactionDT IS NOT NULL GROUP BY hour_slot"""

TIME_FEATURE_SCREENING = f"""WITH {_LABELLED_CTE},
features AS (
    SELECT isFraud, {HOUR_SLOT_EXPR}::INT AS hour_slot, {DAY_INDEX_EXPR}::INT AS day_index,
           (day_index % 7 + 7) % 7 AS week_slot, floor(day_index / 7)::INT AS week_index
    FROM labelled),
rates AS (
    SELECT feature, bucket, {LABEL_TOTALS}, {FRAUD_RATE}
    FROM features UNPIVOT (bucket FOR feature IN (hour_slot, day_index, week_slot, week_index))
    GROUP BY feature, bucket)
SELECT feature, count(*) AS bucket_count,
       first(bucket ORDER BY fraud_rate, bucket) AS low_bucket, min(fraud_rate) AS low_rate,
       first(bucket ORDER BY fraud_rate DESC, bucket) AS high_bucket, max(fraud_rate) AS high_rate,
       high_rate / nullif(low_rate, 0) AS spread
FROM rates GROUP BY feature"""

FRAUD_RATE_BY_CATEGORY = f"""WITH {_LABELLED_CTE},
rates AS (
    SELECT column_name, category, {LABEL_TOTALS}, {FRAUD_RATE}
    FROM (SELECT isFraud, COLUMNS('^(ProductCD|card[46]|._emaildomain|M[1-9])$') FROM labelled)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE isFraud)))
    GROUP BY column_name, category)
SELECT *, fraud_rate / (SELECT nullif(avg((isFraud = 1)::INT), 0) FROM labelled) AS lift
FROM rates"""

FRAUD_RATE_BY_AMOUNT_DECILE = f"""WITH {_LABELLED_CTE},
ranked AS (
    SELECT ProductCD, TransactionAmt, isFraud,
           1 + 10 * (rank() OVER (product ORDER BY TransactionAmt) - 1) // count(*) OVER product
               AS tenth
    FROM labelled WHERE TransactionAmt IS NOT NULL WINDOW product AS (PARTITION BY ProductCD))
SELECT ProductCD, tenth::INT AS decile, min(TransactionAmt) AS min_amount,
       max(TransactionAmt) AS max_amount, {LABEL_TOTALS}, {FRAUD_RATE}
FROM ranked GROUP BY ProductCD, tenth"""

IDENTITY_FRAUD_CUBE = f"""WITH {WAREHOUSE_CTES}
SELECT grouping(ProductCD, has_identity, DeviceType)::INT AS rolled_up,
       ProductCD, has_identity, DeviceType, {LABEL_TOTALS}, {FRAUD_RATE},
       coalesce(sum(TransactionAmt) FILTER (isFraud = 1), 0) AS fraud_amount
FROM joined WHERE isFraud IS NOT NULL
GROUP BY CUBE (ProductCD, has_identity, DeviceType) HAVING count(*) > 0"""

SPLIT_TIME_SPAN = f"""WITH {SOURCE_CTES},
spans AS (
    SELECT dataset_split, min(TransactionDT) AS first_offset, max(TransactionDT) AS last_offset,
           min({DAY_INDEX_EXPR}) AS first_day, max({DAY_INDEX_EXPR}) AS last_day, count(DISTINCT {DAY_INDEX_EXPR}) AS active_days
    FROM (VALUES ('train'), ('test')) splits(dataset_split) LEFT JOIN txn USING (dataset_split)
    GROUP BY dataset_split)
SELECT *, first_day::INT - lag(last_day) OVER (ORDER BY dataset_split DESC) AS gap_days
FROM spans"""

DAILY_FRAUD_TREND = f"""WITH {SOURCE_CTES},
timed AS (SELECT *, {DAY_INDEX_EXPR} AS day_index FROM txn),
calendar AS (
    SELECT dataset_split, unnest(range(min(day_index), max(day_index) + 1))::SMALLINT AS day_index
    FROM timed GROUP BY dataset_split),
daily AS (
    SELECT dataset_split, day_index, count(TransactionID) AS row_count,
           sum(TransactionAmt) AS amount_sum, {LABEL_TOTALS}, {FRAUD_RATE}
    FROM calendar LEFT JOIN timed USING (dataset_split, day_index)
    GROUP BY dataset_split, day_index)
SELECT *, sum(fraud_rows) OVER seven / nullif(sum(labelled_rows) OVER seven, 0) AS fraud_rate_7d
FROM daily WINDOW seven AS (PARTITION BY dataset_split ORDER BY day_index ROWS 6 PRECEDING)"""

TIME_HOLDOUT_SPLIT = f"""
SELECT TransactionID, isFraud::SMALLINT AS isFraud, {DAY_INDEX_EXPR} AS day_index,
       CASE WHEN day_index IS NULL OR isFraud IS NULL THEN 'unused' WHEN day_index <= 122 THEN 'fit'
            WHEN day_index < 153 THEN 'gap' ELSE 'validation' END AS fold
FROM train_transaction"""

CARD_ACTIVITY_SUMMARY = f"""WITH {PAYMENT_CTES}
SELECT card1, count(*) FILTER (dataset_split = 'train') AS train_count,
       count(*) FILTER (dataset_split = 'test') AS test_count, count(DISTINCT {DAY_INDEX_EXPR}) AS active_days,
       sum(TransactionAmt) AS amount_sum, median(TransactionAmt) AS amount_median,
       (SELECT count(DISTINCT DeviceInfo)
        FROM payments own JOIN ident USING (dataset_split, TransactionID)
        WHERE own.card1 IS NOT DISTINCT FROM payments.card1) AS device_models,
       avg((isFraud = 1)::INT) AS fraud_rate
FROM payments GROUP BY card1"""

CARD_RECENT_ACTIVITY = f"""WITH {PAYMENT_CTES},
earlier AS (
    SELECT own.dataset_split, own.TransactionID,
           own.card1 + own.TransactionDT IS NOT NULL AS usable,
           own.TransactionDT - other.TransactionDT AS age, other.TransactionAmt
    FROM payments own LEFT JOIN payments other
        ON own.dataset_split = other.dataset_split AND own.card1 = other.card1
        AND own.TransactionDT > other.TransactionDT)
SELECT dataset_split, TransactionID, min(age) AS seconds_since_last,
       CASE WHEN usable THEN count(*) FILTER (age <= 86400) END AS count_24h,
       sum(TransactionAmt) FILTER (age <= 86400) AS amount_24h
FROM earlier GROUP BY dataset_split, TransactionID, usable"""

# Exact counterpart of ``approx_frequent_cards``. The two match when card cardinality is low.
EXACT_FREQUENT_CARDS = f"""WITH {SOURCE_CTES}
SELECT dataset_split, card1,
       (sum(count(*)) OVER (PARTITION BY dataset_split))::BIGINT AS total_rows,
       count(*) AS row_estimate
FROM txn WHERE card1 IS NOT NULL GROUP BY dataset_split, card1
QUALIFY row_estimate >= 0.004 * total_rows"""

_LINK_CTES = f"""{SOURCE_CTES},
links AS (
    SELECT DISTINCT [card1, addr1] AS payer, [DeviceInfo, id_19::VARCHAR, id_20::VARCHAR] AS device
    FROM txn JOIN ident USING (dataset_split, TransactionID)
    WHERE card1 + addr1 + id_19 + id_20 IS NOT NULL AND DeviceInfo IS NOT NULL),
payers AS (
    SELECT DISTINCT payer, payer IN (
        SELECT [card1, addr1] FROM train_transaction
        WHERE isFraud = 1 AND card1 + addr1 IS NOT NULL) AS fraud
    FROM links),
steps AS (SELECT DISTINCT a.payer, b.payer AS neighbour FROM links a JOIN links b USING (device))"""

LINKED_PAYER_GROUPS = f"""WITH RECURSIVE {_LINK_CTES},
reach(origin, payer) AS (
    SELECT payer, payer FROM payers
    UNION SELECT origin, neighbour FROM reach JOIN steps USING (payer) WHERE origin < neighbour),
members AS (SELECT payer, min(origin) AS smallest FROM reach GROUP BY payer),
rings AS (
    SELECT smallest, count(DISTINCT payer) AS payer_count, count(DISTINCT device) AS device_count,
           count(DISTINCT payer) FILTER (fraud) AS fraud_payers
    FROM members JOIN links USING (payer) JOIN payers USING (payer) GROUP BY smallest)
SELECT payer[1]::BIGINT AS card1, payer[2] AS addr1, smallest[1]::BIGINT AS group_card1,
       smallest[2] AS group_addr1, payer_count, device_count, fraud_payers
FROM members JOIN rings USING (smallest)"""

FRAUD_LINK_DISTANCE = f"""WITH RECURSIVE {_LINK_CTES},
reach(payer, hops, origin) USING KEY (payer) AS (
    SELECT payer, 0, payer FROM payers WHERE fraud
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(origin) FROM reach JOIN steps USING (payer)
    WHERE neighbour NOT IN (SELECT payer FROM recurring.reach) GROUP BY neighbour)
SELECT payer[1]::BIGINT AS card1, payer[2] AS addr1, hops, origin[1]::BIGINT AS source_card1,
       origin[2] AS source_addr1
FROM payers LEFT JOIN reach USING (payer)"""

_KNOWN_FRAUD_METRICS = ", ".join(
    f"""CASE WHEN {column} IS NOT NULL AND day IS NOT NULL THEN (
        SELECT {agg_expr} FROM dated earlier
        WHERE earlier.{column} = dated.{column} AND earlier.day <= dated.day - 31)
    END AS {prefix}_{suffix}"""
    for prefix, column in (
        ("card", "card1"),
        ("region", "addr1"),
        ("domain", "P_emaildomain"),
    )
    for suffix, agg_expr in (
        ("known", "count(isFraud)"),
        ("rate", "avg((isFraud = 1)::INT)"),
    )
)

KNOWN_FRAUD_HISTORY = f"""WITH {SOURCE_CTES},
dated AS (
    SELECT DISTINCT dataset_split, TransactionID, card1, addr1, P_emaildomain, isFraud, {DAY_INDEX_EXPR} AS day
    FROM txn)
SELECT dataset_split, TransactionID, {_KNOWN_FRAUD_METRICS} FROM dated"""
