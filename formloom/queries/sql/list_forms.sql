WITH
-- include: form_columns
, described AS (
    SELECT cohort, form_name AS form, min(line_no) AS first_line,
        count(DISTINCT field_name) FILTER (field_type IS DISTINCT FROM 'notes') AS n_fields,
        EXISTS (FROM forms f WHERE f.source = d.cohort AND f.form = d.form_name) AS is_produced,
        (SELECT count(*) FROM event_map m WHERE m.cohort = d.cohort AND m.form = d.form_name)
            AS n_map_rows
    FROM data_dictionary d
    WHERE cohort IN ('adult', 'pediatric', 'pregnancy') AND form_name IS NOT NULL
    GROUP BY cohort, form_name
)
SELECT cohort, form, row_number() OVER (PARTITION BY cohort ORDER BY first_line)::INT AS form_no,
    n_fields, is_produced, n_map_rows,
    if(in_core, row_number() OVER (PARTITION BY in_core ORDER BY form), NULL)::INT AS core_no
FROM (SELECT *, cohort = 'adult' AND is_produced AND n_map_rows = 1 AS in_core FROM described)
