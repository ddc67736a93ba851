-- include: form_rows
, form_audit AS (
    SELECT source, form, count(row_no) AS n_rows,
        count(DISTINCT (record_id, redcap_event_name, redcap_repeat_instance))
            FILTER (row_no IS NOT NULL) AS n_keys
    FROM forms LEFT JOIN form_rows USING (source, form)
    GROUP BY ALL
)
