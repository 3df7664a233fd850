"""DuckDB SQL reference implementations of selected corpus plans, used in tests."""

from clickweir.llm.license_templates import LICENSE_TEMPLATES

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, words[n:n + 9] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS n FROM items)
    WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS n,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT len(run) AS size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(n, n + len(run))) AS word
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

_TEMPLATE_VALUES_SQL = ",\n".join(
    f"({n}, '{label}', $${wording}$$, {verbatim})"
    for n, (label, wording, verbatim) in enumerate(LICENSE_TEMPLATES)
)

LICENSE_LABELS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
templates AS (
    SELECT template, label, verbatim, {_WORDS_SQL} AS wording
    FROM (VALUES {_TEMPLATE_VALUES_SQL}) AS given(template, label, text, verbatim)
),
blocks AS (
    SELECT doc_id, unnest([words[n:n + 63] FOR n IN range(1, len(words) + 1, 32)]) AS block
    FROM docs
),
matches AS (
    SELECT doc_id, label, NULL AS place,
           len(list_intersect(block, wording)) / len(list_distinct(wording)) AS containment
    FROM blocks, templates
    WHERE NOT verbatim AND containment >= 0.85
    UNION ALL
    SELECT doc_id, label,
           unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(wording)] = wording]), 1
    FROM docs, templates
    WHERE verbatim AND list_has_all(words, wording)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place IS NOT NULL), '')
           AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(containment), 0) AS score
FROM docs LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 3, 1) + 1)]
    ) END AS shingles
    FROM documents, (SELECT regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW same AS (PARTITION BY normalised)
"""
