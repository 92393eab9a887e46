SELECT unit_id, path[1].id AS root_id, depth,
    if(path IS NULL, NULL, '/' || array_to_string([step.id FOR step IN path], '/')) AS id_path,
    [step.name FOR step IN path IF step.level = 1][-1] AS level_1,
    [step.name FOR step IN path IF step.level = 2][-1] AS level_2,
    [step.name FOR step IN path IF step.level = 3][-1] AS level_3,
    [step.name FOR step IN path IF step.level = 4][-1] AS level_4,
    [step.name FOR step IN path IF step.level = 5][-1] AS level_5
FROM org_units LEFT JOIN rooted_units USING (unit_id)
