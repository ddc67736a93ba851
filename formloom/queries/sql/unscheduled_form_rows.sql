WITH
-- include: form_rows
, due AS (SELECT form, unique_event_name AS redcap_event_name FROM event_map WHERE cohort = 'adult')
SELECT form, record_id, redcap_event_name, count(*) AS n_rows,
    redcap_event_name IN (SELECT redcap_event_name FROM due) AS event_known
FROM form_rows ANTI JOIN due USING (form, redcap_event_name)
WHERE source = 'adult'
GROUP BY form, record_id, redcap_event_name
