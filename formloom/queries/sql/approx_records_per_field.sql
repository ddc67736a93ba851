WITH
-- include: cells
SELECT name AS column_name, substr(record_id, 4, 4) AS site, count(*) AS n_cells,
    count(DISTINCT record_id) AS approx_records
FROM cells WHERE source = 'adult'
GROUP BY GROUPING SETS ((column_name, site), (column_name))
