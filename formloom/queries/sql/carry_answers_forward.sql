WITH
-- include: cells
,
-- include: schedule
, observed AS (
    SELECT record_id, name AS field_name, visit_no AS observed_at, max(value) AS answer
    FROM cells JOIN schedule USING (redcap_event_name)
    WHERE source = 'adult' AND name IN ('vacc_vaccyn', 'ongoing_yn', 'weight_kg') AND value <> '-88'
    GROUP BY ALL
),
last_visits AS (
    SELECT record_id, max(visit_no) AS last_visit
    FROM adult_export JOIN schedule USING (redcap_event_name) GROUP BY ALL
)
SELECT record_id, field_name, visit_no, arg_max(answer, observed_at) AS answer,
    visit_no - max(observed_at) AS visits_carried
FROM observed JOIN last_visits USING (record_id)
JOIN schedule ON visit_no BETWEEN observed_at AND last_visit
GROUP BY record_id, field_name, visit_no
