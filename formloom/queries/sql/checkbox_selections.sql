WITH
-- include: columns
,
-- include: cells
, options AS (
    SELECT DISTINCT source, name, position, field_name,
        regexp_replace(name[length(field_name) + 4:], '^_', '-') AS code
    FROM columns JOIN data_dictionary USING (cohort)
    WHERE source = 'adult' AND field_type = 'checkbox' AND starts_with(name, field_name || '___')
)
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance, field_name,
    count(*)::INT AS n_selected, string_agg(code, ',' ORDER BY position) AS codes
FROM cells JOIN options USING (source, name)
WHERE value = '1'
GROUP BY row_no, record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    field_name
