WITH
-- include: zip_index
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    zip_code, present.region_state, coalesce(present.region, 'Other') AS region,
    zip_prior, earlier.region_state AS region_state_prior,
    coalesce(earlier.region, 'Other') AS region_prior, present.region <> earlier.region AS moved
FROM adult_export
LEFT JOIN zip_index present ON present.zip_key = zip_code
LEFT JOIN zip_index earlier ON earlier.zip_key = zip_prior
WHERE zip_code <> '' OR zip_prior <> ''
