-- The change that wins for each row, and the ids of the rows that changes name.
winners AS (
    SELECT * FROM adult_increments
    QUALIFY row_number() OVER (
        PARTITION BY record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance
        ORDER BY saved_at DESC, change_id DESC
    ) = 1
),
changed_keys AS (
    SELECT to_json([record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance])
    FROM winners
)
