WITH fates AS (
    SELECT facility, nets, CASE
        WHEN created_by IS NULL THEN 'no_creator'
        WHEN row_order IN (SELECT row_order FROM worker_households) THEN 'kept'
        WHEN coalesce(household_id, '') = '' THEN 'blank_id'
        ELSE 'repeat' END AS fate
    FROM registration_needs
)
SELECT facility, sum(nets)::BIGINT AS facility_nets,
    sum(if(fate = 'no_creator', nets, 0))::BIGINT AS no_creator_nets,
    sum(if(fate = 'blank_id', nets, 0))::BIGINT AS blank_id_nets,
    sum(if(fate = 'repeat', nets, 0))::BIGINT AS repeat_nets,
    sum(if(fate = 'kept', nets, 0))::BIGINT AS worker_nets
FROM fates
GROUP BY facility
