-- The header of every export, and of the changes.
columns AS (
    SELECT *, name IN (
        'record_id', 'redcap_event_name', 'redcap_repeat_instrument', 'redcap_repeat_instance'
    ) AS is_id
    FROM (
        SELECT 'adult' AS source, 'adult' AS cohort, column_name AS name,
            row_number() OVER () AS position
        FROM (DESCRIBE adult_export)
        UNION ALL
        SELECT 'prior', 'adult', column_name, row_number() OVER ()
        FROM (DESCRIBE adult_export_prior)
        UNION ALL
        SELECT 'changes', 'adult', column_name, row_number() OVER ()
        FROM (DESCRIBE adult_increments)
        UNION ALL
        SELECT 'pediatric', 'pediatric', column_name, row_number() OVER ()
        FROM (DESCRIBE pediatric_export)
        UNION ALL
        SELECT 'pregnancy', 'pregnancy', column_name, row_number() OVER ()
        FROM (DESCRIBE pregnancy_export)
    )
)
