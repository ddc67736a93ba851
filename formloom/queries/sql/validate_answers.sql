WITH
-- include: listed_codes
,
-- include: cells
, formats (text_validation_type, pattern) AS (
    VALUES ('integer', '-?[0-9]+'), ('number', '-?[0-9]+(\.[0-9]+)?'),
        ('date_ymd', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
measured AS (
    SELECT c.*, f.field_name, field_type, pattern, l.code IS NOT NULL AS is_listed, list_transform(
        [value, text_validation_min, text_validation_max],
        lambda text: CASE
            WHEN NOT regexp_full_match(text, pattern) OR starts_with(text, '0000-') THEN NULL
            WHEN text_validation_type = 'date_ymd' THEN epoch(try_cast(text AS DATE))
            WHEN pattern IS NOT NULL THEN try_cast(text AS DOUBLE)
        END
    ) AS sizes
    FROM cells c JOIN adult_fields f ON f.field_name = name
    LEFT JOIN formats USING (text_validation_type)
    LEFT JOIN listed_codes l ON l.field_name = name AND l.code = value
    WHERE source = 'adult'
)
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    field_name, value AS answer,
    CASE
        WHEN field_type IN ('radio', 'dropdown', 'yesno') AND NOT is_listed THEN 'unlisted_code'
        WHEN pattern IS NOT NULL AND sizes[1] IS NULL THEN 'bad_format'
        WHEN sizes[1] < sizes[2] OR sizes[1] > sizes[3] THEN 'out_of_range'
    END AS problem
FROM measured
WHERE problem IS NOT NULL
