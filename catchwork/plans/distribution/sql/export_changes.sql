WITH last_rows AS (
    SELECT *
    FROM export_records
    WHERE household_id IS NOT NULL
        AND folder IN (SELECT folder FROM export_headers WHERE age <= 2 AND complete GROUP BY 1 HAVING count(*) = 2)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY folder, file_name, household_id)
)
SELECT folder, household_id,
    CASE WHEN was.age IS NULL THEN 'added' WHEN now.age IS NULL THEN 'removed' ELSE 'changed' END AS change,
    was.members AS old_members, now.members AS new_members, coalesce(now.nets, 0) - coalesce(was.nets, 0) AS nets_delta
FROM (SELECT * FROM last_rows WHERE age = 1) AS now
FULL JOIN (SELECT * FROM last_rows WHERE age = 2) AS was USING (folder, household_id)
WHERE was.age IS NULL OR now.age IS NULL
    OR was.members IS DISTINCT FROM now.members OR was.org_unit_name IS DISTINCT FROM now.org_unit_name
