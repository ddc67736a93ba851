WITH
-- include: iso_dates
,
-- include: schedule
, enrolled AS (
    SELECT record_id, min(date) AS enrolled
    FROM adult_export JOIN iso_dates ON text = enroll_dt GROUP BY ALL
), visited AS (
    SELECT record_id, visit_no, min(date) AS visit_date
    FROM adult_export JOIN schedule USING (redcap_event_name) JOIN iso_dates ON text = visit_dt
    GROUP BY ALL
)
SELECT record_id, visit_no, visit_date, enrolled + 91 * visit_no AS target_date,
    (visit_date - target_date)::INT AS days_off, if(days_off < 0, 'early', 'late') AS deviation
FROM visited JOIN enrolled USING (record_id)
WHERE abs(days_off) > 30
