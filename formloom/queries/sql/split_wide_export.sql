WITH
-- include: form_columns
,
-- include: cells
SELECT form, record_id, redcap_event_name, count(*)::INT AS n_answers,
    string_agg(name || '=' || value, '|' ORDER BY name) AS cells
FROM cells JOIN form_columns USING (source, name)
WHERE source = 'pregnancy' AND is_check
GROUP BY form, row_no, record_id, redcap_event_name
