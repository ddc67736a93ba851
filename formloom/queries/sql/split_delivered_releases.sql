WITH
-- include: file_rows
, releases AS (
    SELECT array_to_string(string_split(file_path, '/')[:2], '/') AS release_path,
        min(file_path) FILTER (role = 'dictionary') AS dictionary_path,
        min(file_path) FILTER (role = 'export') AS export_path
    FROM delivered WHERE file_path GLOB '*/*/*'
    GROUP BY ALL HAVING count(DISTINCT role) = 3
),
fields AS (
    SELECT file_path AS dictionary_path,
        cells[list_position(header, if(is_api, 'field_name', 'Variable / Field Name'))] AS name,
        cells[list_position(header, if(is_api, 'form_name', 'Form Name'))] AS form,
        cells[list_position(header, if(is_api, 'field_type', 'Field Type'))] AS type
    FROM file_rows WHERE role = 'dictionary' AND is_valid
),
checks AS (
    SELECT DISTINCT release_path, form, file_path, name
    FROM releases JOIN fields USING (dictionary_path) JOIN headers ON file_path = export_path
    WHERE form <> '' AND type <> 'notes' AND list_contains(header, name) AND name NOT IN (
        'record_id', 'redcap_event_name', 'redcap_repeat_instrument', 'redcap_repeat_instance'
    )
),
row_keys AS (
    SELECT file_path, row_no, to_json([
        cells[list_position(header, 'record_id')],
        cells[list_position(header, 'redcap_event_name')],
        cells[list_position(header, 'redcap_repeat_instance')]
    ]) AS key
    FROM file_rows
)
SELECT release_path, form, count(DISTINCT row_no) AS n_rows, count(DISTINCT key) AS n_keys,
    n_rows = n_keys AS passed
FROM checks LEFT JOIN file_cells USING (file_path, name) LEFT JOIN row_keys USING (file_path, row_no)
GROUP BY release_path, form
