"""DuckDB reference SQL for the queries in ``deliveries``."""

from paykiln.functions.logical_types import SPARK_TYPES
from paykiln.layout import (
    IDENTITY_TYPES,
    KINDS,
    SPLITS,
    TRANSACTION_TYPES,
    declared_types,
    file_name,
)
from paykiln.plans.common_sql import (
    CELL_CTES,
    INFERRED_TYPE,
    IS_BOOLEAN,
    IS_NUMBER,
    SOURCE_CTES,
    declared,
    narrowest_type_sql,
)

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^,"]*)"""


def _split_csv_sql(line_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({line_expr}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line_expr} || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


_DECLARED_FILES = ", ".join(
    f"('{file_name(split, kind)}', '{split}', '{kind}', "
    f"{list(declared_types(split, kind))}, {list(declared_types(split, kind).values())})"
    for split in SPLITS
    for kind in KINDS
)

_HEADER_CTES = rf"""
known(file_name, dataset_split, source_kind, expected, expected_types) AS (
    VALUES {_DECLARED_FILES}),
raw_headers AS (
    SELECT *, coalesce({_split_csv_sql("header_text")}, []) AS raw_names
    FROM delivery_files LEFT JOIN known USING (file_name)),
headers AS (
    SELECT *,
        list_transform(raw_names, lambda n: regexp_replace(n, '^id-(\d\d)$', 'id_\1')) AS fixed,
        CASE source_kind
            WHEN 'transaction' THEN raw_names = expected
            WHEN 'identity' THEN list_sort(fixed) = list_sort(expected)
            ELSE false END AS sound
    FROM raw_headers),
header_columns AS (
    SELECT file_id, generate_subscripts(raw_names, 1)::INT AS column_no,
           nullif(unnest(raw_names), '') AS raw_name, nullif(unnest(fixed), '') AS column_name
    FROM headers)"""

_FIELD_CTES = f"""{_HEADER_CTES},
split_lines AS (SELECT line_id, file_id, {_split_csv_sql("line_text")} AS parts FROM delivery_lines),
shaped AS (
    SELECT line_id, file_id, parts
    FROM split_lines JOIN (SELECT file_id, len(raw_names) AS width FROM headers) USING (file_id)
    WHERE len(parts) = width),
line_fields AS (
    SELECT line_id, file_id, generate_subscripts(parts, 1) AS column_no, unnest(parts) AS spelling
    FROM shaped)"""

VALIDATED_LINE_CTES = f"""{_FIELD_CTES},
declared_columns AS (
    SELECT file_id, column_no, column_name, source_kind,
           expected_types[list_position(expected, column_name)] AS declared_type
    FROM header_columns JOIN headers USING (file_id) WHERE sound),
judged AS (
    SELECT *, try_cast(spelling AS DOUBLE) AS x, CASE
        WHEN spelling = '' OR declared_type = 'VARCHAR' THEN NULL
        WHEN declared_type = 'BOOLEAN' THEN CASE WHEN NOT {IS_BOOLEAN} THEN 'syntax' END
        WHEN NOT {IS_NUMBER} THEN 'syntax'
        WHEN declared_type = 'DOUBLE' THEN NULL
        WHEN x != floor(x) THEN 'fraction'
        WHEN CASE declared_type
            WHEN 'UTINYINT' THEN try_cast(x AS UTINYINT) IS NULL
            WHEN 'SMALLINT' THEN try_cast(x AS SMALLINT) IS NULL
            WHEN 'INTEGER' THEN try_cast(x AS INTEGER) IS NULL
            ELSE try_cast(spelling AS BIGINT) IS NULL END THEN 'range' END AS fault
    FROM line_fields JOIN declared_columns USING (file_id, column_no)),
first_misfits AS (
    SELECT line_id, arg_min(column_name, column_no) AS bad_column,
           arg_min(spelling, column_no) AS bad_value
    FROM judged WHERE fault IS NOT NULL GROUP BY line_id),
checked AS (
    SELECT line_id, file_id, delivery_id, arrived_at, dataset_split, source_kind, CASE
            WHEN NOT coalesce(sound, false) THEN 'header'
            WHEN line_id NOT IN (SELECT line_id FROM shaped) THEN 'shape'
            WHEN bad_column IS NOT NULL THEN 'value' END AS reason, bad_column, bad_value
    FROM delivery_lines LEFT JOIN headers USING (file_id) LEFT JOIN first_misfits USING (line_id)),
good_fields AS (
    SELECT checked.*, column_name, nullif(spelling, '') AS spelling, x
    FROM checked JOIN judged USING (line_id) WHERE reason IS NULL)"""

_IDENTITY_COLUMNS = ", ".join(
    f"(max(spelling) FILTER (column_name = '{name}'))::{SPARK_TYPES[logical_type]} AS {name}"
    for name, logical_type in IDENTITY_TYPES.items()
)

VALID_IDENTITY_LINE_CTES = f"""{VALIDATED_LINE_CTES},
identity_lines AS (
    SELECT line_id, file_id, delivery_id, dataset_split, arrived_at, {_IDENTITY_COLUMNS}
    FROM good_fields WHERE source_kind = 'identity' GROUP BY ALL)"""

_TRANSACTION_COLUMNS = ", ".join(
    f"try_cast(nullif(fields[{position}], '') AS {SPARK_TYPES[logical_type]}) AS {name}"
    for position, (name, logical_type) in enumerate(TRANSACTION_TYPES.items(), start=1)
)

VALID_LINE_CTES = f"""{VALID_IDENTITY_LINE_CTES},
transaction_lines AS (
    SELECT line_id, delivery_id, dataset_split, arrived_at, {_TRANSACTION_COLUMNS}
    FROM (SELECT *, if(dataset_split = 'train', parts, parts[:1] || [''] || parts[2:]) AS fields
          FROM checked JOIN split_lines USING (line_id)
          WHERE reason IS NULL AND source_kind = 'transaction'))"""

HEADER_REPAIR = f"""WITH {_HEADER_CTES}
SELECT file_id, column_no, raw_name, column_name AS repaired_name,
       raw_name IS DISTINCT FROM column_name AS renamed
FROM header_columns"""

SCHEMA_CONTRACT = f"""WITH {_HEADER_CTES},
named AS (
    SELECT file_id, source_kind, expected AS wanted,
           CASE source_kind WHEN 'identity' THEN fixed ELSE raw_names END AS found
    FROM headers WHERE source_kind IS NOT NULL),
checks(file_id, check_name, expected, actual) AS (
    SELECT file_id, 'name_count', len(wanted), len(found) FROM named
    UNION ALL SELECT file_id, 'missing_names', 0,
        len(list_filter(wanted, lambda n: NOT list_contains(found, n))) FROM named
    UNION ALL SELECT file_id, 'undeclared_names', 0,
        list_unique(list_filter(found, lambda n: NOT list_contains(wanted, n))) FROM named
    UNION ALL SELECT file_id, 'repeated_names', 0, len(found) - list_unique(found) FROM named
    UNION ALL SELECT file_id, 'misplaced_names', 0,
        len(list_filter(list_zip(found, wanted), lambda p: p[1] IS DISTINCT FROM p[2]))
    FROM named WHERE source_kind = 'transaction')
SELECT file_id, check_name, expected::INT AS expected, actual::INT AS actual,
       expected = actual AS passed,
       (SELECT count(*) FROM delivery_lines l WHERE l.file_id = checks.file_id) AS line_count
FROM checks"""

IDENTITY_HEADER_GATE = f"""WITH {_HEADER_CTES},
staged AS (
    SELECT file_id, expected, unnest(['raw', 'repaired']) AS stage,
           unnest([raw_names, fixed]) AS found
    FROM headers WHERE source_kind = 'identity'),
findings AS (
    SELECT file_id, stage,
        list_filter(found, lambda n: regexp_full_match(n, 'id-[0-9][0-9]')) AS hyphens,
        len(list_filter(found, lambda n: regexp_full_match(n, 'id_[0-9][0-9]')))::INT AS id_names,
        list_filter(['TransactionID', 'DeviceType', 'DeviceInfo'],
            lambda n: NOT list_contains(found, n)) AS absent,
        list_filter(found,
            lambda n, i: NOT list_contains(expected, n) OR list_position(found, n) < i) AS surplus
    FROM staged)
SELECT file_id, stage, len(hyphens)::INT AS hyphen_names, id_names,
    CASE WHEN hyphens != [] THEN 'hyphen' WHEN id_names != 38 THEN 'id_count'
         WHEN absent != [] THEN 'missing' WHEN surplus != [] THEN 'unexpected'
         ELSE 'ok' END AS verdict,
    CASE verdict WHEN 'hyphen' THEN hyphens[1] WHEN 'missing' THEN absent[1]
         WHEN 'unexpected' THEN nullif(surplus[1], '') END AS offender
FROM findings"""

TRANSACTION_HEADER_GATE = f"""WITH {_HEADER_CTES}
SELECT file_id, len(raw_names)::INT AS name_count,
    coalesce(array_to_string(
        list_filter(expected, lambda n: n NOT IN raw_names), ','), '') AS missing_names,
    coalesce(array_to_string(
        list_filter(raw_names, lambda n: n NOT IN expected), ','), '') AS unexpected_names,
    list_filter(range(1, len(raw_names) + len(expected) + 1),
        lambda i: raw_names[i] IS DISTINCT FROM expected[i])[1]::INT AS first_difference,
    raw_names = expected AS passed,
    (SELECT count(*) FROM delivery_lines l WHERE l.file_id = headers.file_id) AS line_count
FROM headers WHERE source_kind = 'transaction'"""

CSV_TYPE_INFERENCE = f"""WITH {_FIELD_CTES}
SELECT file_id, header_columns.column_no, raw_name AS column_name, {INFERRED_TYPE} AS inferred_type,
       count(*) FILTER (spelling != '') AS value_count
FROM header_columns LEFT JOIN line_fields USING (file_id, column_no)
GROUP BY 1, 2, 3"""

CSV_MISFITS_BY_COLUMN = f"""WITH {VALIDATED_LINE_CTES}
SELECT source_kind, column_name, fault, declared_type, count(*) AS field_count,
       count(DISTINCT file_id) AS file_count, min(line_id) AS first_line_id,
       arg_min(spelling, line_id) AS first_value
FROM judged WHERE fault IS NOT NULL GROUP BY ALL"""

DELIVERY_FILE_FAULTS = f"""WITH {VALIDATED_LINE_CTES}
SELECT file_id, line_id, reason, bad_column, bad_value FROM checked WHERE reason != 'header'
QUALIFY line_id = min(line_id) OVER (PARTITION BY file_id)
UNION ALL SELECT file_id, NULL, 'header', NULL, NULL FROM headers WHERE NOT sound"""

RESENT_TRANSACTION_CHANGES = f"""WITH {CELL_CTES}, {VALIDATED_LINE_CTES},
latest AS (
    SELECT dataset_split, try_cast(spelling AS BIGINT) AS TransactionID,
           arg_max(line_id, (arrived_at, line_id)) AS line_id
    FROM good_fields WHERE source_kind = 'transaction' AND column_name = 'TransactionID'
    GROUP BY 1, 2),
known_fields AS (
    SELECT dataset_split, TransactionID::BIGINT AS TransactionID, column_name,
           nullif(spelling, '') AS was, try_cast(spelling AS DOUBLE) AS old_x
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM txn)
    UNPIVOT INCLUDE NULLS (
        spelling FOR column_name IN (COLUMNS(* EXCLUDE (dataset_split, TransactionID)))))
SELECT dataset_split, TransactionID, line_id,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (CASE declared_type
        WHEN 'VARCHAR' THEN was IS DISTINCT FROM nullif(spelling, '')
        WHEN 'BOOLEAN' THEN try_cast(was AS BOOLEAN) IS DISTINCT FROM try_cast(spelling AS BOOLEAN)
        ELSE old_x IS DISTINCT FROM x END), '') AS changed_columns,
    max(old_x) FILTER (column_name = 'TransactionAmt') AS old_amount,
    max(x) FILTER (column_name = 'TransactionAmt') AS new_amount,
    (max(old_x) FILTER (column_name = 'isFraud'))::SMALLINT AS old_label,
    (max(x) FILTER (column_name = 'isFraud'))::SMALLINT AS new_label
FROM latest JOIN judged USING (line_id)
JOIN known_fields USING (dataset_split, TransactionID, column_name)
GROUP BY dataset_split, TransactionID, line_id"""

CSV_LINE_QUARANTINE = f"""WITH {VALIDATED_LINE_CTES}
SELECT line_id, file_id, reason, bad_column, bad_value FROM checked WHERE reason IS NOT NULL"""

IDENTITY_CSV_SCAN = f"""WITH {VALID_IDENTITY_LINE_CTES}
SELECT * EXCLUDE (delivery_id, arrived_at) FROM identity_lines
WHERE file_id NOT IN (SELECT file_id FROM checked WHERE reason IS NOT NULL)"""

DELIVERY_BUILD_VERDICTS = f"""WITH {VALIDATED_LINE_CTES},
records AS (
    SELECT line_id, delivery_id, dataset_split, source_kind,
           (max(spelling) FILTER (column_name = 'TransactionID'))::BIGINT AS payment,
           max(spelling) FILTER (column_name = 'isFraud') AS is_fraud
    FROM good_fields GROUP BY ALL),
built AS (
    SELECT delivery_id, dataset_split, count(*) AS n, count(DISTINCT t.line_id) AS line_count,
           count(t.is_fraud) AS labelled, count(i.line_id) AS n_matched
    FROM (FROM records WHERE source_kind = 'transaction') t
    LEFT JOIN (FROM records WHERE source_kind = 'identity') i
        USING (delivery_id, dataset_split, payment)
    GROUP BY ALL),
builds AS (
    SELECT delivery_id, count(*) FILTER (n = line_count) AS intact_splits, sum(n) AS total,
           sum(labelled) AS total_labelled, sum(n_matched) / sum(n) AS matched_share,
           bool_or(dataset_split = 'train' AND labelled < n) AS lacks_labels
    FROM built GROUP BY ALL),
folders AS (
    SELECT delivery_id, CASE
        WHEN count(source_kind) < 4 THEN 'missing_file'
        WHEN count(*) FILTER (sound) < 4 THEN 'header'
        WHEN delivery_id IN (SELECT delivery_id FROM checked WHERE reason IN ('shape', 'value'))
            THEN 'line' END AS early
    FROM headers GROUP BY delivery_id)
SELECT delivery_id,
    coalesce(early, CASE
        WHEN coalesce(intact_splits, 0) < 2 THEN 'row_count' WHEN lacks_labels THEN 'labels'
        WHEN matched_share <= 0.2 OR matched_share >= 0.3 THEN 'coverage' ELSE 'ok' END) AS verdict,
    CASE WHEN early IS NULL THEN coalesce(total, 0) END::BIGINT AS built_rows,
    CASE WHEN early IS NULL THEN coalesce(total_labelled, 0) END::BIGINT AS labelled_rows,
    CASE WHEN early IS NULL THEN matched_share END AS coverage
FROM folders LEFT JOIN builds USING (delivery_id)"""

PROFILE_UPDATE_FROM_DELIVERIES = f"""WITH {CELL_CTES}, {VALIDATED_LINE_CTES},
old_and_new AS (
    SELECT column_name, x, x AS old_x FROM numbers WHERE source_kind = 'transaction'
    UNION ALL
    SELECT column_name, x, NULL FROM good_fields JOIN all_columns USING (source_kind, column_name)
    WHERE source_kind = 'transaction' AND column_type != 'VARCHAR')
SELECT column_name, count(old_x) AS old_count, count(x) - count(old_x) AS new_count,
       min(x) AS min_value, max(x) AS max_value, {narrowest_type_sql("old_x")} AS old_type,
       {narrowest_type_sql()} AS new_type, old_type != new_type AS changed
FROM old_and_new GROUP BY column_name"""

TRANSACTION_VERSION_HISTORY = f"""WITH {SOURCE_CTES}, {VALID_LINE_CTES},
states AS (
    SELECT DISTINCT dataset_split, {declared(*TRANSACTION_TYPES)} FROM txn
    UNION ALL BY NAME
    SELECT * FROM transaction_lines WHERE TransactionID IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dataset_split, TransactionID, arrived_at)),
changes AS (
    SELECT * FROM (SELECT *, row({", ".join(TRANSACTION_TYPES)}) AS state FROM states)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY dataset_split, TransactionID ORDER BY arrived_at NULLS FIRST))
SELECT dataset_split, TransactionID, (row_number() OVER in_order)::INT AS version_no, line_id,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to,
       TransactionDT, TransactionAmt, isFraud
FROM changes
WINDOW in_order AS (PARTITION BY dataset_split, TransactionID ORDER BY arrived_at NULLS FIRST)"""
