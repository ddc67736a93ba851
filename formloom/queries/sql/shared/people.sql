-- include: study_groups
, people AS (
    SELECT * FROM (
        SELECT record_id, max(nullif(COLUMNS(* EXCLUDE (record_id)), '')),
            max(nullif(vacc_vaccyn, '')) FILTER (redcap_event_name = 'baseline_arm_1') AS vacc_base_f
        FROM adult_export GROUP BY record_id
    ) LEFT JOIN study_groups USING (infect_yn, acute_yn)
)
