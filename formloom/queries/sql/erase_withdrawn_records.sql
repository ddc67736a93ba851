WITH
-- include: kept_rows
, dates (source, dt) AS (VALUES ('prior', '20240306'), ('adult', '20251206')),
judged AS (
    SELECT *, record_id IN (SELECT record_id FROM adult_export WHERE exit_reason = '2') AS withdrew
    FROM kept_rows
)
SELECT dt, form, count(*) FILTER (withdrew) AS n_erased, count(*) FILTER (NOT withdrew) AS n_rows,
    count(DISTINCT record_id) FILTER (NOT withdrew) AS n_records
FROM dates JOIN forms USING (source) LEFT JOIN judged USING (source, form)
GROUP BY ALL
