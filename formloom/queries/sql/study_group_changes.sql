WITH
-- include: study_groups
, states AS (
    SELECT is_new, record_id, coalesce(study_grp, 'Unknown') AS study_grp, vaccine
    FROM (
        SELECT is_new, record_id, max(infect_yn) AS infect_yn, max(acute_yn) AS acute_yn,
            max(nullif(vacc_vaccyn, '')) FILTER (redcap_event_name = 'baseline_arm_1') AS vaccine
        FROM (
            SELECT false AS is_new, * FROM adult_export_prior
            UNION ALL BY NAME SELECT true AS is_new, * FROM adult_export
        )
        GROUP BY ALL
    ) LEFT JOIN study_groups USING (infect_yn, acute_yn)
)
SELECT coalesce(o.study_grp, 'Absent') AS old_group, coalesce(n.study_grp, 'Absent') AS new_group,
    count(*) AS n_records,
    count(*) FILTER (o.record_id = n.record_id AND o.vaccine IS DISTINCT FROM n.vaccine)
        AS n_vaccine_changed
FROM (FROM states WHERE NOT is_new) o FULL JOIN (FROM states WHERE is_new) n ON o.record_id = n.record_id
GROUP BY ALL
