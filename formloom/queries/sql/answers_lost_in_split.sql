WITH
-- include: form_columns
,
-- include: cells
, roles AS (
    SELECT form, name, kind FROM form_columns WHERE source = 'adult'
    UNION
    SELECT form_name, field_name, 'notes' FROM data_dictionary
    WHERE cohort = 'adult' AND field_type = 'notes' AND form_name IS NOT NULL
),
judged AS (
    SELECT form, record_id,
        CASE
            WHEN bool_or(kind = 'field') THEN if(
                form = 'covid_treatment' AND redcap_event_name <> 'baseline_arm_1', 'wrong_event', NULL
            )
            WHEN bool_or(kind = 'checkbox' AND value = '1') THEN 'checkbox_only'
            WHEN bool_or(kind = 'notes') THEN 'notes_only'
        END AS reason
    FROM cells JOIN roles USING (name)
    WHERE source = 'adult'
    GROUP BY form, row_no, record_id, redcap_event_name
)
SELECT substr(record_id, 4, 4) AS site, form, reason, count(*) AS n_rows,
    count(DISTINCT record_id) AS n_records
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
