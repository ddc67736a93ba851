WITH
-- include: file_rows
, dotted AS (
    SELECT *, if(
        is_api,
        replace(name, '_', '.'),
        lower(name).regexp_replace('[\s\pZ]\([^)]*\)', '', 'g')
            .regexp_replace('[^\pL\pN\s\pZ]', '', 'g').regexp_replace('[\s\pZ]+', '.', 'g')
    ) AS dotted_name
    FROM file_cells WHERE role = 'dictionary'
)
SELECT file_path, row_no::INT AS row_no, column_no::INT AS column_no,
    if(is_api, 'api', 'label') AS header_style,
    CASE
        WHEN dotted_name = if(is_api, 'field.name', 'variable.field.name') THEN 'vr.name'
        WHEN is_api AND dotted_name = 'select.choices.or.calculations'
            THEN 'choices.calculations.or.slider.labels'
        ELSE dotted_name
    END AS column_name,
    value AS cell_text
FROM dotted
