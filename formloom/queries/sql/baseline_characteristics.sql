WITH
-- include: people
, aged AS (
    SELECT record_id, biosex, never_smoked,
        unnest([coalesce(study_grp, 'Unknown'), 'Overall']) AS study_grp,
        CASE WHEN age_years SIMILAR TO '[0-9]+' AND try_cast(age_years AS INT) BETWEEN 18 AND 110
            THEN try_cast(age_years AS DOUBLE) END AS age
    FROM people
)
SELECT study_grp, count(record_id) AS n_records, count(age) AS n_age, avg(age) AS age_mean,
    stddev_samp(age) AS age_sd, median(age) AS age_median, count(*) FILTER (biosex = '1') AS n_female,
    count(*) FILTER (never_smoked IN ('0', '1')) AS n_smoking_known,
    count(*) FILTER (never_smoked = '0') AS n_ever_smoked
FROM (FROM aged UNION ALL BY NAME SELECT 'Overall' AS study_grp)
GROUP BY ALL
