-- include: cells
, typed_numbers AS (
    SELECT value, stripped::DOUBLE AS number
    FROM (
        SELECT DISTINCT value, regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped
        FROM cells WHERE source = 'adult'
    )
    WHERE regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
