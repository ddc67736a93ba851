-- include: file_roles
, delivered AS (
    SELECT file_path, file_text, role, if(role = 'export', chr(9), ',') AS separator
    FROM file_texts JOIN file_roles ON string_split(file_path, '/')[-1] GLOB pattern
),
file_records AS (
    SELECT file_path, role, row_no, list_transform(
        regexp_extract_all(
            record || separator, '((?:"[^"]*"|[^"' || separator || '])*)' || separator, 1
        ),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM (
        SELECT file_path, role, separator, regexp_replace(unnest(records), '\r$', '') AS record,
            generate_subscripts(records, 1) - 1 AS row_no
        FROM (
            SELECT *, list_filter(
                regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
                lambda record: record <> chr(13)
            ) AS records
            FROM delivered
        )
    )
),
headers AS (
    SELECT file_path, cells AS header, contains(array_to_string(cells, ''), '_') AS is_api
    FROM file_records WHERE row_no = 0
),
file_rows AS (
    SELECT *, len(cells) = len(header) AS is_valid
    FROM file_records JOIN headers USING (file_path) WHERE row_no > 0
),
file_cells AS (
    SELECT * FROM (
        SELECT file_path, role, is_api, row_no, generate_subscripts(cells, 1) AS column_no,
            unnest(header) AS name, unnest(cells) AS value
        FROM file_rows WHERE is_valid
    )
    WHERE value <> ''
)
