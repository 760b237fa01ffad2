"""DuckDB reference SQL for the exact queries in ``queries``, written for clarity over speed."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATES = f"""WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_NON_WHITESPACE_PATTERN}') AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER later, lead(word, 2) OVER later) AS shingle
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

# Omits the spans column.
CONTAMINATION_COUNTS = f"""WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words,
           least(len(words), 10) AS size
    FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, words[place : place + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items)),
stretches AS (
    SELECT doc_id, place, size, words[place : place + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM texts))),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

# Omits the kept column, which depends on the remaining rules.
QUALITY_COUNTS = f"""WITH
split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_NON_WHITESPACE_PATTERN}') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '{_NON_WHITESPACE_PATTERN}')) AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, place
    FROM (SELECT *, unnest(range(1, len(words) - 6)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place : place + 7]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT hit) AS hits
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS hit FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum(list_transform(words, lambda w: length(w))), 0)::BIGINT AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(hits, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
