WITH
-- include: lake
SELECT request_id, cohort, name AS release_folder, NOT is_match AS is_fallback
FROM requests JOIN chosen_releases USING (request_id)
