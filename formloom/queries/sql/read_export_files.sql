WITH
-- include: file_rows
SELECT file_path, row_no::INT AS row_no, len(r.cells)::INT AS n_cells, is_valid,
    if(is_valid, coalesce(text, ''), NULL) AS cells
FROM file_rows r
LEFT JOIN (
    SELECT file_path, row_no, string_agg(name || '=' || value, '|' ORDER BY name) AS text
    FROM file_cells GROUP BY ALL
) USING (file_path, row_no)
WHERE role = 'export'
