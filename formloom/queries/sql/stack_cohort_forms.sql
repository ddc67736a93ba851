SELECT cohort, dt, record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    vacc_vaccyn, vacc_dty, vacc_dtm, vacc_doses,
    vacc_type___1, vacc_type___2, vacc_type___3, vacc_type___4, vaccine_status_complete
FROM (
    SELECT 'adult' AS cohort, '20240306' AS dt, * EXCLUDE (vaccine_status_complete)
    FROM adult_export_prior
    UNION ALL BY NAME
    SELECT 'adult' AS cohort, '20251206' AS dt, * EXCLUDE (vaccine_status_complete) FROM adult_export
    UNION ALL BY NAME
    SELECT 'pediatric' AS cohort, '20251206' AS dt, * FROM pediatric_export
)
WHERE concat(vacc_vaccyn, vacc_dty, vacc_dtm, vacc_doses, vaccine_status_complete) <> ''
