WITH
-- include: cells
, due AS (
    SELECT DISTINCT record_id, redcap_event_name, form, form || '_complete' AS name
    FROM adult_export JOIN event_map ON unique_event_name = redcap_event_name
    WHERE cohort = 'adult' AND name IN (SELECT column_name FROM (DESCRIBE adult_export))
),
statuses AS (
    SELECT record_id, redcap_event_name, name, max(value) AS status FROM cells
    WHERE source = 'adult' AND value IN ('0', '1', '2') GROUP BY ALL
)
SELECT substr(record_id, 4, 4) AS site, redcap_event_name, form, count(*) AS n_due,
    count(*) FILTER (status = '2') AS n_complete, count(*) FILTER (status = '1') AS n_unverified,
    count(*) FILTER (status = '0') AS n_incomplete, count(*) FILTER (status IS NULL) AS n_no_status,
    n_complete / n_due AS complete_share
FROM due LEFT JOIN statuses USING (record_id, redcap_event_name, name)
GROUP BY site, redcap_event_name, form
