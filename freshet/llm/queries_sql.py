"""Straightforward DuckDB reference queries for the exactly computed columns of the predefined corpus reports."""

_LOWERCASE_CTE = """lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)"""

EXACT_DUPLICATES_SQL = f"""
WITH {_LOWERCASE_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)"""

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH {_LOWERCASE_CTE},
docs AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS words FROM lowered),
items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_PATTERN}') AS words,
        least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items),
doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM doc_windows JOIN item_windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""
