WITH
-- include: people
,
-- include: schedule
, states AS (
    SELECT record_id, visit_no, max(ongoing_yn) = '1' AS ill
    FROM adult_export JOIN schedule USING (redcap_event_name)
    WHERE ongoing_yn IN ('0', '1') GROUP BY ALL
),
spells AS (
    SELECT record_id, min(visit_no) FILTER (NOT ill AND visit_no > onset) AS well_at,
        coalesce(well_at, max(visit_no) FILTER (ill)) - onset AS visits_elapsed
    FROM states
    JOIN (SELECT record_id, min(visit_no) AS onset FROM states WHERE ill GROUP BY ALL) USING (record_id)
    GROUP BY record_id, onset
),
steps AS (
    SELECT study_grp, visits_elapsed,
        (sum(count(*)) OVER (PARTITION BY study_grp ORDER BY visits_elapsed DESC))::BIGINT AS n_at_risk,
        count(well_at) AS n_ended, count(*) - count(well_at) AS n_censored
    FROM spells JOIN people USING (record_id)
    GROUP BY study_grp, visits_elapsed
)
SELECT *,
    product(1 - n_ended / n_at_risk) OVER (PARTITION BY study_grp ORDER BY visits_elapsed) AS still_ill
FROM steps
