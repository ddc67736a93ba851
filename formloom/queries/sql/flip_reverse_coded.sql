WITH
-- include: typed_numbers
, ones AS (SELECT value FROM typed_numbers WHERE number = 1)
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    if(never_smoked <> '', (never_smoked NOT IN (FROM ones))::INT, NULL) AS ever_smoked,
    if(employed_yn <> '', (employed_yn NOT IN (FROM ones))::INT, NULL) AS not_employed,
    if(rested_yn <> '', (rested_yn NOT IN (FROM ones))::INT, NULL) AS not_rested
FROM adult_export
