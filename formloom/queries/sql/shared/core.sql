-- include: core_rows
,
-- include: study_groups
, core AS (
    SELECT spine.*, answers, vacc_base_f, study_grp, substr(record_id, 4, 4) AS site
    FROM sole_rows spine
    LEFT JOIN (
        SELECT record_id, map(list(name), list(value)) AS answers
        FROM sole_cells SEMI JOIN core_forms USING (form) GROUP BY ALL
    ) USING (record_id)
    LEFT JOIN (
        SELECT r.record_id, max(value) AS vacc_base_f
        FROM kept_rows r JOIN cells USING (source, row_no) JOIN form_columns USING (source, form, name)
        WHERE source = 'adult' AND form = 'vaccine_status' AND name = 'vacc_vaccyn'
            AND r.redcap_event_name = 'baseline_arm_1'
        GROUP BY ALL
    ) USING (record_id)
    LEFT JOIN study_groups g
        ON g.infect_yn = answers['infect_yn'] AND g.acute_yn = answers['acute_yn']
    WHERE form = (SELECT min(form) FROM core_forms)
)
