schedule AS (
    SELECT n::INT AS visit_no,
        if(n = 0, 'baseline_arm_1', 'followup_' || n || '_arm_1') AS redcap_event_name
    FROM range(13) AS visits (n)
)
