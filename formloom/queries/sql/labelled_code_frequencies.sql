WITH
-- include: listed_codes
,
-- include: cells
, counted AS (
    SELECT field_name, code, code_label, count(record_id) AS n_rows,
        count(DISTINCT record_id) AS n_records
    FROM listed_codes
    FULL JOIN (
        SELECT field_name, value AS code, record_id FROM cells JOIN adult_fields ON field_name = name
        WHERE source = 'adult' AND field_type IN ('radio', 'dropdown', 'yesno')
    ) USING (field_name, code)
    WHERE field_name IN (SELECT column_name FROM (DESCRIBE adult_export))
        AND field_name NOT SIMILAR TO 'record_id|redcap_.*'
    GROUP BY ALL
)
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY field_name), 0) AS share FROM counted
