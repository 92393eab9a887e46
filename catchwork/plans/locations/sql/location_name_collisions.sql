SELECT loser.unit_id, unit_name, loser.depth, winner.unit_id AS winner_id, namesakes,
    (SELECT count(*) FROM org_units WHERE parent.id = loser.unit_id) AS adopted_children,
    loser.parent_name IS NOT DISTINCT FROM winner.parent_name AS same_parent_name
FROM rooted_units AS loser JOIN winning_units AS winner USING (unit_name)
WHERE loser.unit_id <> winner.unit_id
