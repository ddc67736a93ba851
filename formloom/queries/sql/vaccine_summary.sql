WITH
-- include: form_rows
SELECT r.record_id, max(value) FILTER (r.redcap_event_name = 'baseline_arm_1') AS vacc_base_f,
    max(value) AS vacc_vaccyn_max
FROM form_rows r LEFT JOIN (FROM cells WHERE name = 'vacc_vaccyn') USING (source, row_no)
WHERE source = 'adult' AND form = 'vaccine_status'
GROUP BY ALL
