-- include: columns
, form_columns AS (
    SELECT *, kind IN ('field', 'status') AS is_check
    FROM (
        SELECT c.source, d.form_name AS form, c.name, c.position,
            CASE
                WHEN c.is_id THEN 'id'
                WHEN bool_or(d.field_type IS DISTINCT FROM 'notes' AND c.name = d.field_name)
                    THEN 'field'
                WHEN bool_or(
                    d.field_type IS DISTINCT FROM 'notes' AND starts_with(c.name, d.field_name || '___')
                ) THEN 'checkbox'
                WHEN c.source = 'pediatric' AND c.name = d.form_name || '_complete' THEN 'status'
            END AS kind
        FROM columns c JOIN data_dictionary d USING (cohort)
        WHERE d.form_name IS NOT NULL
        GROUP BY c.source, d.form_name, c.name, c.position, c.is_id
    )
    WHERE kind IS NOT NULL
),
forms AS (SELECT DISTINCT source, form FROM form_columns WHERE is_check)
