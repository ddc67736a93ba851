WITH
-- include: form_rows
SELECT * EXCLUDE (source, row_no, n_cells) FROM form_rows WHERE source = 'adult'
