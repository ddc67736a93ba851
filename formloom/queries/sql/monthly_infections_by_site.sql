WITH
-- include: dated_export
, by_site AS (SELECT substr(record_id, 4, 4) AS site, date AS month_start, record_id FROM infections),
calendar AS (
    SELECT site,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM by_site GROUP BY site
)
SELECT site, month_start, count(record_id) AS n_infected,
    (sum(count(record_id)) OVER (PARTITION BY site ORDER BY month_start))::BIGINT AS n_cumulative
FROM calendar LEFT JOIN by_site USING (site, month_start)
GROUP BY site, month_start
