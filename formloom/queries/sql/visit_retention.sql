WITH
-- include: iso_dates
,
-- include: schedule
, enrolled AS (
    SELECT record_id, min(date) AS date FROM adult_export JOIN iso_dates ON text = enroll_dt GROUP BY ALL
)
SELECT date_trunc('quarter', date)::DATE AS enroll_quarter, visit_no, count(*) AS n_due,
    count(attended) AS n_attended, n_attended / n_due AS retention
FROM enrolled JOIN schedule ON date + 91 * visit_no + 30 <= DATE '2025-12-06'
LEFT JOIN (
    SELECT DISTINCT record_id, redcap_event_name, true AS attended FROM adult_export WHERE visit_dt <> ''
) USING (record_id, redcap_event_name)
GROUP BY 1, 2
