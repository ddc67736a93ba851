WITH
-- include: lake
SELECT if(release_cohort IS NULL, workspace, workspace || '/' || parts[2]) AS release_path,
    count(*) FILTER (role = 'dictionary') AS n_dictionaries,
    count(*) FILTER (role = 'event_map') AS n_event_maps,
    count(*) FILTER (role = 'export') AS n_exports,
    min(file_path) FILTER (role = 'dictionary') AS dictionary_path,
    min(file_path) FILTER (role = 'event_map') AS event_map_path,
    min(file_path) FILTER (role = 'export') AS export_path,
    count(DISTINCT role) = 3 AS is_complete
FROM files
WHERE release_cohort IS NOT NULL
    OR workspace NOT IN (SELECT workspace FROM files WHERE release_cohort IS NOT NULL)
GROUP BY release_path
