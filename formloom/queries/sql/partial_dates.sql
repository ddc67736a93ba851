WITH
-- include: dated_export
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    index_date, vacc_date, reinf_date, med_date
FROM dated_export
