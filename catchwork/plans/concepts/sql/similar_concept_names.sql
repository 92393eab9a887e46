WITH sets AS (
    SELECT term, list_distinct([term[place:place + 2] FOR place IN range(1, len(term) - 1)]) AS pieces
    FROM concept_terms
), listed AS (
    SELECT term, len(pieces) AS size, unnest(pieces) AS piece FROM sets
)
SELECT a.term AS term_a, b.term AS term_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed AS a JOIN listed AS b USING (piece)
WHERE a.term < b.term
GROUP BY a.term, b.term, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
