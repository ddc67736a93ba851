WITH
-- include: form_rows
, taken AS (SELECT name FROM form_columns WHERE source = 'adult' AND form = 'covid_treatment')
SELECT record_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    if('rx_yn' IN (FROM taken), rx_yn, NULL) AS rx_yn,
    if('rx_care' IN (FROM taken), rx_care, NULL) AS rx_care,
    if('rx_drug___1' IN (FROM taken), rx_drug___1, NULL) AS rx_drug___1,
    if('rx_drug___2' IN (FROM taken), rx_drug___2, NULL) AS rx_drug___2,
    if('rx_drug___3' IN (FROM taken), rx_drug___3, NULL) AS rx_drug___3,
    if('rx_days' IN (FROM taken), rx_days, NULL) AS rx_days,
    'covid_treatment' AS form
FROM (SELECT row_number() OVER () AS row_no, * FROM adult_export)
WHERE row_no IN (SELECT row_no FROM form_rows WHERE source = 'adult' AND form = 'covid_treatment')
