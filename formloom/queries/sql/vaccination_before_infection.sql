WITH
-- include: dated_export
SELECT i.record_id, i.date AS infection_date, max(vacc_date) AS last_dose_date,
    date_diff('month', max(vacc_date), i.date)::INT AS months_since_dose,
    count(DISTINCT vacc_date) AS n_earlier_doses
FROM infections i
LEFT JOIN (FROM dated_export WHERE vacc_vaccyn = '1') d
    ON d.record_id = i.record_id AND vacc_date < i.date
GROUP BY i.record_id, i.date
