WITH instances AS (
    SELECT record_id, redcap_event_name, redcap_repeat_instrument,
        redcap_repeat_instance::BIGINT AS instance,
        instance = max(instance) OVER (
            PARTITION BY record_id, redcap_event_name, redcap_repeat_instrument
        ) AS is_last,
        CASE redcap_repeat_instrument
            WHEN 'symptom_diary' THEN severity
            WHEN 'lab_results' THEN lab_value
            WHEN 'medications' THEN med_name
            WHEN 'end_of_study' THEN exit_reason
        END AS answer
    FROM adult_export
    WHERE redcap_repeat_instrument <> '' AND redcap_repeat_instance SIMILAR TO '[0-9]{1,9}'
)
SELECT record_id, redcap_event_name, redcap_repeat_instrument, count(DISTINCT instance) AS n_instances,
    max(instance) AS last_instance, max(answer) FILTER (is_last AND answer <> '') AS last_answer
FROM instances
GROUP BY ALL
