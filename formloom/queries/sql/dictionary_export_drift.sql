WITH
-- include: columns
,
-- include: cells
, releases (source, dt) AS (VALUES ('prior', '20240306'), ('adult', '20251206')),
fields AS (FROM data_dictionary WHERE cohort = 'adult'),
owned AS (
    SELECT source, name, field_name, form_name
    FROM columns JOIN fields ON name = field_name OR starts_with(name, field_name || '___')
)
SELECT DISTINCT dt, field_name AS item_name, 'not_exported' AS issue, NULL::BIGINT AS n_filled
FROM releases r, fields f
WHERE NOT EXISTS (FROM owned o WHERE o.source = r.source AND o.field_name = f.field_name)
UNION ALL
SELECT dt, name, if(count(field_name) = 0, 'not_in_dictionary', 'no_form'), coalesce(max(n_filled), 0)
FROM releases JOIN columns USING (source)
LEFT JOIN owned USING (source, name)
LEFT JOIN (SELECT source, name, count(*) AS n_filled FROM cells GROUP BY ALL) USING (source, name)
WHERE NOT is_id AND (
    field_name IS NOT NULL
    OR name NOT IN (SELECT form_name || '_complete' FROM fields WHERE form_name IS NOT NULL)
)
GROUP BY dt, name
HAVING count(form_name) = 0
