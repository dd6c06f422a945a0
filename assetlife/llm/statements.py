"""Brute-force DuckDB reference queries for selected corpus jobs, intended for small tables."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM split, range(1, greatest(len(words) - 3, 2)) AS starts(start)
    WHERE len(words) > 0
),
nodes AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN nodes AS a ON a.id = shared.id JOIN nodes AS b ON b.id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN components USING (id)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_REPORT_SQL = f"""
WITH
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, words[start:start + 9] AS stretch
    FROM items, range(1, greatest(len(words) - 8, 2)) AS starts(start)
    WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS stretch
    FROM texts, (SELECT DISTINCT len(stretch) AS size FROM windows),
        range(1, len(words) - size + 2) AS starts(start)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM stretches JOIN windows USING (stretch), range(start, start + size) AS inside(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
