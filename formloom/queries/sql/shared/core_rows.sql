-- include: kept_rows
, core_forms AS (
    SELECT form FROM event_map JOIN forms USING (form)
    WHERE cohort = 'adult' AND source = 'adult'
    GROUP BY form HAVING count(*) = 1
),
sole_rows AS (
    SELECT * FROM kept_rows WHERE source = 'adult'
    QUALIFY count(*) OVER (PARTITION BY form, record_id) = 1
),
sole_cells AS (
    SELECT r.form, r.record_id, c.name, c.value
    FROM sole_rows r JOIN cells c USING (source, row_no) JOIN form_columns USING (source, form, name)
)
