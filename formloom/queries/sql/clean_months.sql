WITH
-- include: typed_numbers
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    name AS field_name, value AS raw_text, if(number BETWEEN 0 AND 12, number, NULL) AS clean_month
FROM cells LEFT JOIN typed_numbers USING (value)
WHERE source = 'adult' AND name IN ('index_dtm', 'vacc_dtm', 'reinf_dtm', 'med_dtm')
