"""DuckDB reference SQL for the exact (non-approximate) queries in ``profiling``."""

from paykiln.functions.logical_types import INTEGER_RANGES
from paykiln.layout import IDENTITY_TYPES, TRANSACTION_TYPES
from paykiln.plans.common_sql import (
    CELL_CTES,
    INFERRED_TYPE,
    IS_BOOLEAN,
    SOURCE_CTES,
    narrowest_type_sql,
)

NUMERIC_PROFILE = f"""WITH {CELL_CTES}
SELECT source_kind, column_name, column_no, min(x) AS min_value, max(x) AS max_value,
       bool_and(x % 1 = 0) AS is_whole
FROM numbers GROUP BY ALL"""

COLUMN_NULL_COUNTS = f"""WITH {CELL_CTES}
SELECT source_kind, column_name, count(*) AS row_count,
       count(*) FILTER (spelling IS NULL) AS null_count, null_count / row_count AS null_share
FROM cells GROUP BY source_kind, column_name"""

NULL_COUNTS = f"""
SELECT column_name, null_count FROM ({COLUMN_NULL_COUNTS}) WHERE column_name LIKE 'M_'"""

COLUMN_DISTINCT_COUNTS = f"""WITH {CELL_CTES}
SELECT source_kind, column_name, count(DISTINCT x) AS distinct_count FROM numbers GROUP BY ALL
UNION ALL SELECT source_kind, column_name, count(DISTINCT spelling) FROM texts GROUP BY ALL"""

DISTINCT_COUNT = f"""
SELECT column_name, distinct_count FROM ({COLUMN_DISTINCT_COUNTS}) WHERE column_name LIKE 'M_'"""

COLUMN_TOP_VALUES = f"""WITH {CELL_CTES},
counts AS (
    SELECT source_kind, column_name, spelling AS value_text, count(*) AS row_count
    FROM texts WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT source_kind, column_name,
       row_number() OVER (per_column ORDER BY row_count DESC, value_text)::INT AS value_rank,
       value_text, row_count, row_count / sum(row_count) OVER per_column AS value_share
FROM counts WINDOW per_column AS (PARTITION BY source_kind, column_name) QUALIFY value_rank <= 5"""

TEXT_SPELLING_VARIANTS = f"""WITH {CELL_CTES}
SELECT source_kind, column_name, spelling AS value_text, count(*) AS row_count,
       first(spelling) OVER alike AS usual_text, first(count(*)) OVER alike AS usual_rows
FROM texts GROUP BY source_kind, column_name, spelling
WINDOW alike AS (
    PARTITION BY source_kind, column_name, lower(trim(spelling, ' '))
    ORDER BY count(*) DESC, spelling)
QUALIFY value_text != usual_text"""

NEAR_CONSTANT_COLUMNS = f"""WITH {CELL_CTES},
counts AS (
    SELECT source_kind, column_name, x, count(*) AS n FROM numbers WHERE x IS NOT NULL GROUP BY ALL)
SELECT source_kind, column_name, sum(n)::BIGINT AS value_count,
       first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count,
       CASE WHEN top_count = value_count THEN 'constant'
            WHEN top_count * 20 >= value_count * 19 THEN 'near_constant'
            ELSE 'varied' END AS verdict
FROM counts GROUP BY source_kind, column_name"""

NULL_PATTERN_GROUPS = f"""WITH {CELL_CTES},
flags AS (
    SELECT 'transaction' AS source_kind, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM txn)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'identity', * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM ident)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE row_no)))),
patterns AS (
    SELECT source_kind, column_name, column_no, count(*) FILTER (is_null) AS null_count,
           list_sort(list(row_no) FILTER (is_null)) AS null_rows
    FROM flags JOIN all_columns USING (source_kind, column_name) GROUP BY ALL)
SELECT source_kind, column_name, arg_min(column_name, column_no) OVER alike AS group_name,
       (count(*) OVER alike)::INT AS group_size, null_count
FROM patterns WINDOW alike AS (PARTITION BY source_kind, null_rows)"""

WEEKLY_NULL_SHIFTS = f"""WITH {SOURCE_CTES},
shares AS (
    SELECT column_name, week_index,
           lag(null_share) OVER (PARTITION BY column_name ORDER BY week_index) AS previous_share,
           null_share
    FROM (
        SELECT floor(TransactionDT / 604800)::SMALLINT AS week_index,
               (count(*) - count(COLUMNS(* EXCLUDE dataset_split))) / count(*)
        FROM txn WHERE TransactionDT IS NOT NULL GROUP BY week_index)
    UNPIVOT (null_share FOR column_name IN (COLUMNS(* EXCLUDE week_index))))
SELECT * FROM shares WHERE previous_share IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY column_name ORDER BY abs(null_share - previous_share) DESC, week_index) = 1"""

REDUNDANT_COLUMN_PAIRS = """WITH
opaque AS MATERIALIZED (
    SELECT row_no, column_name[2:]::SMALLINT AS place, x
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS('^V[0-9]+$') FROM train_transaction)
    UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE row_no))))
SELECT 'V' || a.place AS column_a, 'V' || b.place AS column_b, count(*) AS shared_rows,
       corr(a.x, b.x) AS correlation
FROM opaque a JOIN opaque b ON a.row_no = b.row_no AND a.place < b.place
GROUP BY a.place, b.place
HAVING shared_rows >= 100 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
    AND abs(correlation) >= 0.95"""

LABEL_SIGNAL_BY_COLUMN = """WITH
labelled AS (
    SELECT * FROM (
        SELECT isFraud = 1 AS fraud, try_cast(COLUMNS(* EXCLUDE (TransactionID, isFraud)) AS DOUBLE)
        FROM train_transaction WHERE isFraud IS NOT NULL)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE fraud)))
    WHERE column_name IN (
        SELECT column_name FROM (DESCRIBE train_transaction) WHERE column_type != 'VARCHAR')),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x NULLS LAST)
              + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS middle_rank
    FROM labelled),
summed AS (
    SELECT column_name, count(x) AS filled_rows, count(*) - count(x) AS null_rows,
           avg(fraud::INT) FILTER (x IS NOT NULL) AS fraud_rate_filled,
           avg(fraud::INT) FILTER (x IS NULL) AS fraud_rate_null, count(x) FILTER (fraud) AS frauds,
           sum(middle_rank) FILTER (fraud AND x IS NOT NULL) AS rank_sum
    FROM ranked GROUP BY column_name)
SELECT * EXCLUDE (frauds, rank_sum),
       (rank_sum - frauds * (frauds + 1) / 2) / nullif(frauds * (filled_rows - frauds), 0) AS auc
FROM summed"""

SPLIT_NUMERIC_DRIFT = f"""WITH {CELL_CTES},
counts AS (
    SELECT source_kind, column_name, x, count(*) FILTER (dataset_split = 'train') AS train,
           count(*) FILTER (dataset_split = 'test') AS test
    FROM numbers WHERE column_name NOT IN ('TransactionID', 'isFraud') GROUP BY ALL),
gaps AS (
    SELECT *, sum(train) OVER (filled ORDER BY x) / nullif(sum(train) OVER filled, 0)
              - sum(test) OVER (filled ORDER BY x) / nullif(sum(test) OVER filled, 0) AS gap
    FROM counts WINDOW filled AS (PARTITION BY source_kind, column_name, x IS NULL))
SELECT source_kind, column_name,
       sum(train * (x IS NULL)::INT) / nullif(sum(train), 0) AS train_null_share,
       sum(test * (x IS NULL)::INT) / nullif(sum(test), 0) AS test_null_share,
       max(abs(gap)) FILTER (x IS NOT NULL) AS max_cdf_gap
FROM gaps GROUP BY source_kind, column_name"""

SPLIT_CATEGORY_SHIFT = f"""WITH {CELL_CTES},
counts AS (
    SELECT source_kind, column_name, count(spelling) FILTER (dataset_split = 'train') AS train,
           count(spelling) FILTER (dataset_split = 'test') AS test
    FROM texts GROUP BY source_kind, column_name, spelling),
gaps AS (
    SELECT *, train / nullif(sum(train) OVER per_column, 0)
              - test / nullif(sum(test) OVER per_column, 0) AS gap
    FROM counts WINDOW per_column AS (PARTITION BY source_kind, column_name))
SELECT source_kind, column_name, count(*) FILTER (train > 0) AS train_values,
       count(*) FILTER (test > 0) AS test_values,
       count(*) FILTER (train = 0 AND test > 0) AS unseen_values,
       sum(test * (train = 0)::INT)::BIGINT AS unseen_rows, sum(abs(gap)) / 2 AS mix_distance
FROM gaps GROUP BY source_kind, column_name"""

PICK_TYPES = f"""WITH {CELL_CTES}
SELECT source_kind, column_name, column_no, {narrowest_type_sql()} AS chosen_type
FROM numbers GROUP BY ALL"""

TYPE_HISTOGRAM = f"""WITH {CELL_CTES},
choices AS (
    SELECT source_kind, column_name, column_type AS inferred, {narrowest_type_sql()} AS chosen
    FROM numbers GROUP BY ALL
    UNION ALL
    SELECT source_kind, column_name,
           CASE WHEN bool_and({IS_BOOLEAN}) FILTER (spelling != '') THEN 'BOOLEAN'
                ELSE 'VARCHAR' END AS inferred, inferred
    FROM texts GROUP BY source_kind, column_name)
SELECT source_kind, stage, type_name, count(*)::INT AS column_count
FROM choices UNPIVOT (type_name FOR stage IN (inferred, chosen)) GROUP BY ALL"""

COLUMNS_BY_TYPE = f"""
SELECT source_kind, chosen_type,
       row_number() OVER (PARTITION BY source_kind ORDER BY count(*) DESC, min(column_no))::INT
           AS type_rank,
       count(*)::INT AS column_count,
       array_to_string(list(column_name ORDER BY column_no)[:6], ', ')
           || CASE WHEN count(*) > 6 THEN ' ...' ELSE '' END AS preview
FROM ({PICK_TYPES}) GROUP BY source_kind, chosen_type"""

ALL_NULL_COLUMNS = f"""
SELECT * EXCLUDE chosen_type FROM ({PICK_TYPES}) WHERE chosen_type = 'ALL_NULL'"""

STORAGE_SAVINGS = f"""WITH {SOURCE_CTES},
sizes AS (
    SELECT 'transaction' AS source_kind, count(*) AS row_count FROM txn
    UNION ALL SELECT 'identity', count(*) FROM ident),
widths AS (
    SELECT source_kind, count(*)::INT AS numeric_columns, 8 * numeric_columns AS bytes_before,
           sum(CASE chosen_type WHEN 'UTINYINT' THEN 1 WHEN 'SMALLINT' THEN 2
                                WHEN 'INTEGER' THEN 4 ELSE 8 END)::INT AS bytes_after,
           (bytes_after + count(*) FILTER (chosen_type = 'UTINYINT'))::INT AS bytes_after_signed
    FROM ({PICK_TYPES}) GROUP BY source_kind)
SELECT *, 100 * (bytes_before - bytes_after) / bytes_before AS saved_percent,
       row_count * bytes_before / 1e9 AS gb_before, row_count * bytes_after / 1e9 AS gb_after
FROM sizes JOIN widths USING (source_kind)"""

_DECLARED_RANGES = ", ".join(
    str((name, logical_type, *INTEGER_RANGES[logical_type]))
    for name, logical_type in (TRANSACTION_TYPES | IDENTITY_TYPES).items()
    if logical_type in INTEGER_RANGES
)

DECLARED_TYPE_HEADROOM = f"""WITH {CELL_CTES},
ranges(column_name, declared_type, low, high) AS (VALUES {_DECLARED_RANGES})
SELECT source_kind, column_name, declared_type, {narrowest_type_sql()} AS needed_type,
       max(x / CASE WHEN x < 0 THEN low ELSE high END) AS range_used,
       CASE WHEN bool_or(x % 1 != 0 OR x NOT BETWEEN low AND high) THEN 'too_narrow'
            WHEN needed_type != declared_type THEN 'oversized'
            WHEN range_used >= 0.9 THEN 'tight' ELSE 'fits' END AS verdict
FROM numbers JOIN ranges USING (column_name) GROUP BY source_kind, column_name, declared_type"""

TYPE_FIT_ACROSS_SPLITS = f"""WITH {CELL_CTES},
sided AS (
    SELECT source_kind, column_name, x, CASE WHEN dataset_split = 'train' THEN x END AS train,
           CASE WHEN dataset_split = 'test' THEN x END AS test
    FROM numbers WHERE column_name != 'isFraud'),
choices AS (
    SELECT source_kind, column_name, {narrowest_type_sql("train")} AS train_type,
           {narrowest_type_sql("test")} AS test_type, {narrowest_type_sql()} AS joint_type
    FROM sided GROUP BY ALL)
SELECT choices.*, count(test) FILTER (test IS DISTINCT FROM CASE train_type
        WHEN 'UTINYINT' THEN try_cast(test AS UTINYINT)
        WHEN 'SMALLINT' THEN try_cast(test AS SMALLINT)
        WHEN 'INTEGER' THEN try_cast(test AS INTEGER) WHEN 'BIGINT' THEN try_cast(test AS BIGINT)
        WHEN 'DOUBLE' THEN test END) AS test_misfits
FROM choices JOIN sided USING (source_kind, column_name) GROUP BY ALL"""

DISCOVERED_TYPE_CTES = f"""{CELL_CTES},
read_back AS (SELECT *, try_cast(spelling AS DOUBLE) AS x FROM cells),
discovered AS (
    SELECT source_kind, column_name, column_no,
        CASE WHEN count(*) FILTER (spelling != '') = 0 THEN column_type
             ELSE {INFERRED_TYPE} END AS inferred_type,
        CASE WHEN inferred_type IN ('BIGINT', 'DOUBLE') THEN {narrowest_type_sql()}
             ELSE inferred_type END AS chosen_type,
        chosen_type != 'ALL_NULL' AS kept
    FROM read_back GROUP BY source_kind, column_name, column_no, column_type)"""

NARROWED_TABLE_WRITE = f"""WITH {DISCOVERED_TYPE_CTES},
measured AS (
    SELECT column_name, column_no AS source_no, nullif(spelling, '') AS spelling,
        CASE chosen_type WHEN 'UTINYINT' THEN 'smallint' WHEN 'INTEGER' THEN 'int'
             WHEN 'VARCHAR' THEN 'string' ELSE lower(chosen_type) END AS stored_type,
        CASE chosen_type WHEN 'VARCHAR' THEN NULL
             WHEN 'BOOLEAN' THEN try_cast(spelling AS BOOLEAN)::DOUBLE ELSE x END AS figure
    FROM read_back JOIN discovered USING (source_kind, column_name, column_no)
    WHERE kept AND source_kind = 'transaction')
SELECT column_name, row_number() OVER (ORDER BY source_no)::INT AS column_no, stored_type,
       count(spelling) AS value_count, min(figure) AS min_value, max(figure) AS max_value,
       sum(figure) AS value_sum
FROM measured GROUP BY column_name, source_no, stored_type"""

LINEITEM_TYPE_NARROWING = f"""WITH
all_columns AS (
    SELECT column_name, column_type, row_number() OVER ()::INT AS column_no
    FROM (DESCRIBE lineitem)),
numbers AS (
    SELECT * FROM (SELECT try_cast(COLUMNS(*)::VARCHAR AS DOUBLE) FROM lineitem)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*))))
SELECT column_name, column_no, count(x) AS value_count, min(x) AS min_value, max(x) AS max_value,
       {narrowest_type_sql()} AS chosen_type
FROM numbers JOIN all_columns USING (column_name)
WHERE column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') GROUP BY ALL"""
