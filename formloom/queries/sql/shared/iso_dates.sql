-- Every real date written YYYY-MM-DD in a date column of the adult export.
iso_dates AS (
    SELECT DISTINCT text, try_cast(text AS DATE) AS date
    FROM (SELECT unnest([enroll_dt, visit_dt, lab_dt, diary_dt, exit_dt]) AS text FROM adult_export)
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= DATE '0001-01-01'
)
