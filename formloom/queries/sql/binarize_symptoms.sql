SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    CASE
        WHEN COLUMNS('^sym_.*') IN ('1', '2') THEN 1
        WHEN COLUMNS('^sym_.*') NOT IN ('', '98', '-88') THEN 0
    END
FROM adult_export
