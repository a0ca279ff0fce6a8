"""DuckDB reference queries used by the tests to verify the results of some corpus jobs."""

COMMON_LINE_REMOVAL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM numbered
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT [doc_id]) >= 5
), judged AS (
    SELECT keyed.*, common.line_key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common ON keyed.line_key = common.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), onward AS (
    SELECT row_no, first_word,
        list(word) OVER (PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first_word FROM docs)
), phrases AS (
    SELECT row_no, width, first_word, array_to_string(words[: width], ' ') AS phrase
    FROM onward, (SELECT DISTINCT width FROM windows)
), covered AS (
    SELECT row_no, item_id, unnest(range(first_word, first_word + width)) AS word_no
    FROM phrases JOIN windows USING (width, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""
