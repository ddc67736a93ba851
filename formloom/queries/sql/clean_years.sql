WITH
-- include: cells
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    name AS field_name, value AS raw_text,
    2000 + try_cast(regexp_extract(value, '(19|2[0-5])[\s\pZ]*$', 1) AS INT) AS clean_year
FROM cells
WHERE source = 'adult' AND name IN ('index_dty', 'vacc_dty', 'reinf_dty', 'med_dty')
