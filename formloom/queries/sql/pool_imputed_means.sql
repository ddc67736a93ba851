WITH copies AS (
    SELECT study_grp, redcap_event_name, name AS measure, imputation_no,
        count(*) AS n, avg(value) AS estimate, var_samp(value) / count(*) AS variance
    FROM (UNPIVOT imputed_visits ON fatigue_score, walk_metres, back_at_work, n_sessions)
    WHERE isfinite(value)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT study_grp, redcap_event_name, measure, count(*) AS n_copies, sum(n)::BIGINT AS n_values,
    avg(estimate) AS pooled_mean,
    sqrt(avg(variance) + (1 + 1 / count(*)) * var_samp(estimate)) AS std_error
FROM copies
GROUP BY ALL
