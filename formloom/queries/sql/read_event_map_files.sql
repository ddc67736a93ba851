WITH
-- include: file_rows
SELECT file_path, f.value AS form, count(*) AS n_map_rows, count(DISTINCT e.value) AS n_events,
    count(*) = 1 AS is_single_event
FROM file_cells f
LEFT JOIN (FROM file_cells WHERE name = 'unique_event_name') e USING (file_path, row_no)
WHERE f.role = 'event_map' AND f.name = 'form'
GROUP BY ALL
