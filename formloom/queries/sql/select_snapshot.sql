WITH
-- include: lake
SELECT request_id, cohort, path AS snapshot_path, snapshot_dt
FROM requests LEFT JOIN chosen_snapshots USING (request_id)
WHERE cohort IS NOT NULL
