-- include: file_roles
, cohorts (cohort, alias, prefix) AS (
    VALUES ('adult', 'adult', 'STUDYAdult_Data_'), ('pediatric', 'ped', 'STUDYPediatric_Data_'),
        ('congenital', 'cong', 'STUDYCongenital_Data_'),
        ('pregnancy', 'pregnancy', 'STUDYPregnancy_Data_')
),
files AS (
    SELECT f.*, parts[1] AS workspace, role, c.cohort AS release_cohort
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM lake_files) f
    LEFT JOIN file_roles ON parts[-1] GLOB pattern
    LEFT JOIN cohorts c ON len(parts) > 2 AND starts_with(parts[2], prefix)
    WHERE len(parts) > 1
),
folders AS (
    SELECT DISTINCT array_to_string(parts[:depth - 1], '/') AS parent, parts[depth] AS name,
        parent || '/' || name AS path
    FROM (SELECT parts, unnest(range(2, len(parts))) AS depth FROM files)
),
finished AS (
    SELECT array_to_string(parts[:-2], '/') AS path FROM files
    WHERE parts[-1] = 'snapshot.json' AND size_bytes > 0
),
requests AS (
    SELECT r.* REPLACE (c.cohort AS cohort), coalesce(dt SIMILAR TO '[0-9]{8}', false) AS is_dated
    FROM load_requests r LEFT JOIN cohorts c ON lower(r.cohort) IN (c.cohort, c.alias)
),
chosen_releases AS (
    SELECT request_id, name,
        coalesce(contains(name, dt[:6]) OR contains(name, dt[:4] || '.' || dt[5:6]), false) AS is_match
    FROM requests JOIN cohorts USING (cohort)
    LEFT JOIN folders ON parent = workspace AND starts_with(name, prefix)
    WHERE is_dated
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY is_match DESC, name DESC) = 1
),
chosen_snapshots AS (
    SELECT * FROM (
        SELECT request_id, dt, f.path, f.name AS snapshot_dt, 1 AS priority
        FROM requests
        LEFT JOIN folders own ON own.path = workspace || '/DM/' || cohort
        JOIN folders f ON f.parent = coalesce(own.path, workspace || '/DM')
        UNION ALL
        SELECT request_id, dt, path, name[length(cohort) + 2:], 2
        FROM requests JOIN folders ON parent = workspace || '/DM' AND starts_with(name, cohort || '_')
    )
    WHERE snapshot_dt SIMILAR TO '[0-9]+' AND coalesce(dt = snapshot_dt, true)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY snapshot_dt DESC, priority) = 1
)
