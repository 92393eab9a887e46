WITH RECURSIVE needs AS MATERIALIZED (
    SELECT DISTINCT row_order AS here, target_row AS there FROM concept_links WHERE target_row IS NOT NULL
), reached AS (
    SELECT here AS origin, there AS here FROM needs
    UNION
    SELECT origin, there FROM reached JOIN needs USING (here)
), walks AS (
    SELECT row_order, row_order AS here, 0 AS steps
    FROM concepts
    WHERE row_order NOT IN (SELECT origin FROM reached WHERE here IN (SELECT origin FROM reached WHERE origin = here))
    UNION
    SELECT row_order, there, steps + 1 FROM walks JOIN needs USING (here)
), counts AS (
    SELECT row_order, count(DISTINCT target_row) AS dependencies,
        count(DISTINCT item) FILTER (target_row IS NULL) AS unresolved
    FROM concepts LEFT JOIN concept_links USING (row_order)
    GROUP BY row_order
)
SELECT counts.*, wave IS NULL AS blocked, wave
FROM counts LEFT JOIN (SELECT row_order, max(steps) AS wave FROM walks GROUP BY row_order) USING (row_order)
