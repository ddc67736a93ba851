WITH saved AS (
    SELECT *, to_json(
        [record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance]
    )::VARCHAR AS row_key
    FROM (
        SELECT *, TIMESTAMPTZ '2024-03-06 00:00:00+00' AS saved_at FROM adult_export_prior
        UNION ALL BY NAME
        SELECT *, TIMESTAMPTZ '2025-12-06 00:00:00+00' AS saved_at FROM adult_export
        UNION ALL BY NAME
        SELECT * EXCLUDE (received_at) FROM adult_increments
    )
),
versions AS (
    SELECT row_key, saved_at, max(change_id) AS winner,
        row_number() OVER in_order AS version_no, lead(saved_at) OVER in_order AS ended_at
    FROM (
        SELECT row_key, saved_at, change_id FROM saved
        UNION ALL
        SELECT row_key, unnest(['2024-03-06 00:00:00+00', '2025-12-06 00:00:00+00']::TIMESTAMPTZ[]), NULL
        FROM saved
    )
    GROUP BY row_key, saved_at
    WINDOW in_order AS (PARTITION BY row_key ORDER BY saved_at)
),
answers AS (
    SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance, row_key,
        name AS column_name, saved_at, ended_at, version_no, max(value) AS answer
    FROM (
        UNPIVOT saved
        ON COLUMNS(lambda c: c NOT SIMILAR TO 'row_key|saved_at|change_id|change_kind|record_id|redcap_.*')
    ) JOIN versions USING (row_key, saved_at)
    WHERE value <> '' AND change_id IS NOT DISTINCT FROM winner AND change_kind IS DISTINCT FROM 'delete'
    GROUP BY ALL
),
runs AS (
    SELECT *, version_no - row_number() OVER (
        PARTITION BY row_key, column_name, answer ORDER BY version_no
    ) AS run
    FROM answers
)
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance, column_name,
    answer, min(saved_at) AS valid_from, arg_max_null(ended_at, version_no) AS valid_to
FROM runs
GROUP BY 1, 2, 3, 4, 5, 6, run
