WITH
-- include: form_rows
, repeated AS (
    SELECT form, record_id, redcap_event_name, redcap_repeat_instance, count(*) AS n_rows,
        count(DISTINCT [redcap_repeat_instrument]) AS n_instruments,
        min(row_no) AS first_row, list(row_no) AS row_nos
    FROM form_rows WHERE source = 'adult'
    GROUP BY ALL HAVING count(*) > 1
),
disagreements AS (
    SELECT form, first_row, name
    FROM (SELECT 'adult' AS source, form, first_row, n_rows, unnest(row_nos) AS row_no FROM repeated)
    JOIN cells USING (source, row_no) JOIN form_columns USING (source, form, name)
    WHERE is_check
    GROUP BY form, first_row, name, n_rows HAVING count(DISTINCT value) > 1 OR count(*) < n_rows
)
SELECT form, record_id, redcap_event_name, redcap_repeat_instance, n_rows, n_instruments,
    coalesce(string_agg(name, ',' ORDER BY name), '') AS differing_fields
FROM repeated LEFT JOIN disagreements USING (form, first_row)
GROUP BY ALL
