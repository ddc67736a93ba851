WITH
-- include: cells
,
-- include: schedule
PIVOT (
    SELECT record_id, name AS field_name, redcap_event_name[:-7] AS visit, value
    FROM cells JOIN schedule USING (redcap_event_name)
    WHERE source = 'adult' AND (starts_with(name, 'sym_') OR name = 'ongoing_yn')
)
ON visit IN (
    'baseline', 'followup_1', 'followup_2', 'followup_3', 'followup_4', 'followup_5', 'followup_6',
    'followup_7', 'followup_8', 'followup_9', 'followup_10', 'followup_11', 'followup_12'
)
USING max(value)
