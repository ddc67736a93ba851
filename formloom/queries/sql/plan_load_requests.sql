WITH
-- include: lake
, stocked AS (
    SELECT path
    FROM (SELECT role, unnest([workspace, workspace || '/' || parts[2]]) AS path FROM files)
    GROUP BY path HAVING count(DISTINCT role) = 3
),
decided AS (
    SELECT request_id, s.path AS snapshot, concat_ws('/', workspace, r.name) AS release,
        CASE
            WHEN cohort IS NULL THEN 'unknown_cohort'
            WHEN NOT is_dated THEN 'bad_date'
            WHEN s.path IN (FROM finished) AND recompile IS NOT TRUE THEN 'load'
            WHEN release IN (FROM stocked) THEN 'build'
            ELSE 'missing_files'
        END AS decision
    FROM requests
    LEFT JOIN chosen_snapshots s USING (request_id)
    LEFT JOIN chosen_releases r USING (request_id)
)
SELECT request_id, decision,
    CASE WHEN decision = 'load' THEN snapshot WHEN decision IN ('build', 'missing_files') THEN release END
        AS folder_path
FROM decided
