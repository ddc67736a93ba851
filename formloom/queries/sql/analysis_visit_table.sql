WITH
-- include: people
,
-- include: dated_export
,
-- include: iso_dates
, symptom_counts AS (
    SELECT record_id, redcap_event_name,
        (count(DISTINCT name) FILTER (value IN ('1', '2')))::INT AS n_symptoms
    FROM cells WHERE source = 'adult' AND starts_with(name, 'sym_') GROUP BY ALL
)
SELECT record_id, redcap_event_name, study_grp, visit_date, index_date,
    (visit_date - index_date)::INT AS days_since_index, n_symptoms
FROM symptom_counts
JOIN (SELECT record_id, study_grp FROM people) USING (record_id)
JOIN (SELECT record_id, min(index_date) AS index_date FROM dated_export GROUP BY ALL) USING (record_id)
LEFT JOIN (
    SELECT record_id, redcap_event_name, min(date) AS visit_date
    FROM adult_export JOIN iso_dates ON text = visit_dt GROUP BY ALL
) USING (record_id, redcap_event_name)
