WITH
-- include: people
,
-- include: zip_index
SELECT coalesce(region, 'Other') AS region, count(*) AS n_records,
    count(*) FILTER (vacc_base_f NOT IN ('9', '10', '-88')) AS n_answered,
    count(*) FILTER (vacc_base_f = '1') AS n_vaccinated, n_vaccinated / nullif(n_answered, 0) AS coverage
FROM people LEFT JOIN zip_index ON zip_key = zip_code
GROUP BY 1
