WITH RECURSIVE holders AS (
    SELECT DISTINCT household_id, upper(trim(head_id, $white_space)) AS card
    FROM registrations
    WHERE household_id IS NOT NULL
), real_cards AS (
    SELECT * FROM holders WHERE card <> '' QUALIFY count(*) OVER (PARTITION BY card) <= 10
), links AS MATERIALIZED (
    SELECT a.household_id AS here, b.household_id AS there FROM real_cards AS a JOIN real_cards AS b USING (card)
), reached AS (
    SELECT household_id, household_id AS here FROM holders
    UNION
    SELECT household_id, there FROM reached JOIN links USING (here)
)
SELECT household_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY household_id
