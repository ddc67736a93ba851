WITH
-- include: form_audit
SELECT source AS cohort, form, n_rows, n_keys, n_rows = n_keys AS passed
FROM form_audit
WHERE source IN ('adult', 'pediatric', 'pregnancy')
