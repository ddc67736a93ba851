WITH
-- include: kept_rows
SELECT * EXCLUDE (source, row_no, n_cells) FROM kept_rows WHERE source = 'pediatric'
