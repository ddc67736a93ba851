WITH RECURSIVE records AS (SELECT DISTINCT record_id FROM adult_export),
claims AS (
    SELECT record_id AS one, prior_record_id AS other FROM adult_export
    WHERE prior_record_id <> '' AND prior_record_id IN (FROM records)
),
links AS (FROM claims UNION ALL SELECT other, one FROM claims),
reached (record_id, other) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT record_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT record_id, min(other) AS person_id, count(*) AS n_records,
    count(DISTINCT substr(other, 4, 4)) AS n_sites
FROM reached
GROUP BY ALL
