WITH
-- include: iso_dates
, visits AS (
    SELECT record_id, redcap_event_name, min(date) AS visit_date
    FROM adult_export JOIN iso_dates ON text = visit_dt GROUP BY ALL
),
results AS (
    SELECT record_id, lab_test, date AS lab_date, try_cast(lab_value AS DOUBLE) AS lab_value
    FROM adult_export JOIN iso_dates ON text = lab_dt
    WHERE lab_test <> '' AND adult_export.lab_value SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
)
SELECT v.*, lab_test, lab_date, lab_value, (visit_date - lab_date)::INT AS days_before
FROM visits v
LEFT JOIN results r ON r.record_id = v.record_id AND lab_date BETWEEN visit_date - 90 AND visit_date
QUALIFY row_number() OVER (
    PARTITION BY v.record_id, redcap_event_name, lab_test ORDER BY lab_date DESC, lab_value DESC
) = 1
