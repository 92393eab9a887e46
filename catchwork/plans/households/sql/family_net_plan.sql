WITH marked AS (
    SELECT facility, nets, coalesce(members, 0) AS members,
        coalesce(trim(household_id, $white_space), '') = '' AS unidentified,
        unidentified OR row_order = max(row_order) OVER (PARTITION BY cluster_id, unidentified) AS counts
    FROM registration_needs
    LEFT JOIN household_identity_clusters USING (household_id)
), summed AS (
    SELECT facility, count(*) AS registrations, count(*) FILTER (counts) AS families,
        sum(if(counts, members, 0))::BIGINT AS population, sum(if(counts, nets, 0))::BIGINT AS nets,
        sum(if(counts, 0, nets))::BIGINT AS nets_saved
    FROM marked
    GROUP BY facility
)
SELECT *, nets // 50 AS bales, nets % 50 AS loose FROM summed
