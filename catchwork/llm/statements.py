"""Reference implementations of the corpus queries expressible in plain DuckDB SQL, used as test oracles."""

EXACT_COPIES_SQL = r"""
WITH spaced AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM spaced
WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM worded
), held AS MATERIALIZED (
    SELECT row, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row AS one, b.row AS other FROM held AS a JOIN held AS b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT row, doc_id AS reached_id FROM sets
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row, min(reached_id) AS component_id FROM reached GROUP BY row) USING (row)
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), used AS MATERIALIZED (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM used GROUP BY ALL HAVING count(DISTINCT row) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(occurrences, 0) AS occurrences
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS occurrences FROM used GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT lang, source, term, occurrences,
        1 + 1000000000::HUGEINT * (occurrences + 5) // sum(occurrences + 5) OVER own AS share,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS lang_share
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.share - b.share)) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share FROM shares WHERE occurrences > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
"""
