WITH
-- include: adult_fields
,
-- include: cells
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    form_name AS form, field_name, field_type, value AS answer
FROM cells JOIN adult_fields ON field_name = name
WHERE source = 'adult' AND form_name IS NOT NULL AND field_type IS DISTINCT FROM 'notes'
