WITH
-- include: core_rows
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    answers['enroll_dt'] AS enroll_dt, answers['infect_yn'] AS infect_yn,
    answers['acute_yn'] AS acute_yn, answers['index_dty'] AS index_dty,
    answers['index_dtm'] AS index_dtm, answers['referral'] AS referral,
    answers['prior_record_id'] AS prior_record_id,
    form,
    answers['age_years'] AS age_years, answers['biosex'] AS biosex,
    answers['race___1'] AS race___1, answers['race___2'] AS race___2,
    answers['race___3'] AS race___3, answers['race___4'] AS race___4,
    answers['race___5'] AS race___5, answers['race____88'] AS race____88,
    answers['education'] AS education, answers['zip_code'] AS zip_code,
    answers['zip_prior'] AS zip_prior, answers['language_other'] AS language_other,
    answers['exit_dt'] AS exit_dt, answers['exit_reason'] AS exit_reason,
    answers['hx_asthma'] AS hx_asthma, answers['hx_diabetes'] AS hx_diabetes,
    answers['hx_heart'] AS hx_heart, answers['hx_kidney'] AS hx_kidney,
    answers['hx_immune'] AS hx_immune, answers['never_smoked'] AS never_smoked
FROM sole_rows
JOIN (
    SELECT record_id, map(list(name), list(value)) AS answers FROM sole_cells
    WHERE form = 'enrollment' OR form IN (FROM core_forms) GROUP BY ALL
) USING (record_id)
WHERE form = 'enrollment'
