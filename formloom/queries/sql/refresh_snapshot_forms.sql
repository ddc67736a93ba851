WITH
-- include: form_rows
,
-- include: winning_changes
, keyed AS (
    SELECT source, form, row_no,
        to_json([record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance]) AS key
    FROM form_rows WHERE source IN ('adult', 'changes')
),
per_key AS (
    SELECT form, key, count(*) FILTER (source = 'adult') AS n_before,
        count(*) FILTER (
            if(source = 'adult', key NOT IN (FROM changed_keys), row_no IN (SELECT change_id FROM winners))
        ) AS n_after
    FROM keyed GROUP BY ALL
)
SELECT form, coalesce(sum(k.n_before), 0)::BIGINT AS n_before,
    coalesce(sum(k.n_after), 0)::BIGINT AS n_after,
    count(*) FILTER (k.n_before = 0 AND k.n_after > 0) AS n_keys_added,
    count(*) FILTER (k.n_before > 0 AND k.n_after = 0) AS n_keys_removed
FROM forms LEFT JOIN per_key k USING (form)
WHERE source = 'adult'
GROUP BY form
