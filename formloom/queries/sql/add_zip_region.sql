WITH
-- include: zip_index
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    zip_code, region_state, coalesce(region, 'Other') AS region
FROM adult_export LEFT JOIN zip_index ON zip_key = zip_code
