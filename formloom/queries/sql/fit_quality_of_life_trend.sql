WITH
-- include: schedule
, items AS (
    SELECT record_id, visit_no, name, max(value)::INT AS points
    FROM (UNPIVOT adult_export ON COLUMNS('^qol_q[1-8]$')) JOIN schedule USING (redcap_event_name)
    WHERE value IN ('1', '2', '3', '4', '5')
    GROUP BY ALL
),
observed AS (
    SELECT infect_yn, record_id, visit_no, avg(points) AS score
    FROM items JOIN (
        SELECT record_id, max(infect_yn) AS infect_yn FROM adult_export GROUP BY ALL
    ) USING (record_id)
    WHERE infect_yn IN ('0', '1')
    GROUP BY ALL
    HAVING count(*) >= 4
),
lines AS (
    SELECT infect_yn, avg(visit_no) AS middle,
        regr_intercept(score, visit_no) AS intercept, regr_slope(score, visit_no) AS slope
    FROM observed GROUP BY ALL HAVING count(DISTINCT visit_no) > 1
),
records AS (
    SELECT infect_yn, intercept, slope, record_id, count(*) AS n,
        sum((visit_no - middle) * (score - intercept - slope * visit_no)) AS pull,
        sum((visit_no - middle) ** 2) AS spread
    FROM observed LEFT JOIN lines USING (infect_yn)
    GROUP BY ALL
)
SELECT infect_yn, count(*) AS n_records, sum(n)::BIGINT AS n_visits, intercept, slope,
    if(count(*) > 1, sqrt(sum(pull ** 2)) / sum(spread), NULL) AS slope_std_error
FROM records
GROUP BY ALL
