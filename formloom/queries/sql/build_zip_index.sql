WITH
-- include: zip_index
SELECT zip_key, length(zip_key) = 3 AS is_prefix, region_state, coalesce(region, 'Other') AS region
FROM zip_index
