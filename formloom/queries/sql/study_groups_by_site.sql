WITH
-- include: core
SELECT site, study_grp, count(*) AS n_records, count(*) FILTER (vacc_base_f = '1') AS n_vaccinated
FROM core
GROUP BY ALL
