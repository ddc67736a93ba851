WITH
-- include: form_columns
SELECT source AS cohort, form, name AS column_name,
    row_number() OVER (PARTITION BY source, form ORDER BY kind <> 'id', position)::INT AS column_no,
    kind, is_check
FROM form_columns JOIN forms USING (source, form)
WHERE source IN ('adult', 'pediatric', 'pregnancy')
