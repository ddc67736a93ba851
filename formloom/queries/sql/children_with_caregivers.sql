WITH
-- include: people
, children AS (
    SELECT record_id, max(nullif(infect_yn, '')) AS infect_yn,
        max(nullif(caregiver_record_id, '')) AS caregiver_record_id
    FROM pediatric_export GROUP BY ALL
)
SELECT c.*, p.record_id IS NOT NULL AS caregiver_found, study_grp,
    if(caregiver_found, count(*) OVER (PARTITION BY caregiver_record_id) - 1, NULL) AS n_siblings
FROM children c LEFT JOIN people p ON p.record_id = caregiver_record_id
