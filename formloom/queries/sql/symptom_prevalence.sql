WITH
-- include: people
,
-- include: cells
SELECT study_grp, c.redcap_event_name, name AS symptom, count(DISTINCT record_id) AS n_answered,
    count(DISTINCT record_id) FILTER (value IN ('1', '2')) AS n_yes, n_yes / n_answered AS prevalence
FROM cells c JOIN people USING (record_id)
WHERE source = 'adult' AND starts_with(name, 'sym_') AND value NOT IN ('98', '-88')
GROUP BY 1, 2, 3
