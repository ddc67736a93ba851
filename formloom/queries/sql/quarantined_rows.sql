WITH
-- include: core_rows
SELECT form, record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    reason, cells
FROM (
    SELECT *, 'repeated_key' AS reason
    FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM form_rows WHERE source = 'adult')
    QUALIFY count(*) OVER (PARTITION BY form, record_id, redcap_event_name, redcap_repeat_instance) > 1
    UNION ALL BY NAME
    SELECT *, 'repeated_record' AS reason
    FROM kept_rows SEMI JOIN core_forms USING (form)
    WHERE source = 'adult'
    QUALIFY count(*) OVER (PARTITION BY form, record_id) > 1
)
