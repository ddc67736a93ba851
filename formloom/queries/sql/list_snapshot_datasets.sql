WITH
-- include: lake
, inside AS (
    SELECT array_to_string(parts[:depth], '/') AS snapshot_path,
        regexp_extract(parts[depth], '[0-9]+') AS snapshot_dt, parts[depth + 1][:-9] AS stem, size_bytes
    FROM (SELECT *, if(parts[3] IN (SELECT cohort FROM cohorts), 4, 3) AS depth FROM files)
    WHERE parts[2] = 'DM' AND ends_with(parts[depth + 1], '.parquet') AND (
        parts[depth] SIMILAR TO '[0-9]+'
        OR parts[3] SIMILAR TO '(adult|pediatric|congenital|pregnancy)_[0-9]+'
    )
)
SELECT snapshot_path, snapshot_dt, if(starts_with(stem, 'formds_list_'), 'form', 'table') AS kind,
    regexp_replace(stem, '^formds_list_', '') AS dataset,
    count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
    snapshot_path IN (FROM finished) AS is_complete
FROM inside
GROUP BY snapshot_path, snapshot_dt, stem
