-- include: form_columns
,
-- include: cells
, form_rows AS NOT MATERIALIZED (
    SELECT source, form, row_no,
        record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
        string_agg(name || '=' || value, '|' ORDER BY name) AS cells,
        count(*) AS n_cells
    FROM cells JOIN form_columns USING (source, name)
    WHERE form <> 'covid_treatment' OR redcap_event_name = 'baseline_arm_1'
    GROUP BY ALL
    HAVING bool_or(is_check)
)
