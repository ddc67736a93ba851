-- include: form_rows
, kept_rows AS NOT MATERIALIZED (
    SELECT * FROM (SELECT * EXCLUDE (row_no), min(row_no) AS row_no FROM form_rows GROUP BY ALL)
    QUALIFY count(*) OVER (
        PARTITION BY source, form, record_id, redcap_event_name, redcap_repeat_instance
    ) = 1
)
