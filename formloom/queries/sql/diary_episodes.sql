WITH
-- include: iso_dates
, bad_days AS (
    SELECT record_id, date, max(try_cast(severity AS INT)) AS worst
    FROM adult_export JOIN iso_dates ON text = diary_dt
    WHERE severity SIMILAR TO '0*([0-9]|10)'
    GROUP BY ALL HAVING worst >= 6
),
marked AS (
    SELECT *, lag(date) OVER (PARTITION BY record_id ORDER BY date) IS DISTINCT FROM date - 1 AS is_first
    FROM bad_days
)
SELECT record_id, start_date, max(date) AS end_date, count(*)::INT AS n_days,
    max(worst) AS peak_severity, avg(worst) AS mean_severity
FROM (
    SELECT *, max(date) FILTER (is_first) OVER (PARTITION BY record_id ORDER BY date) AS start_date
    FROM marked
)
GROUP BY ALL
