-- include: typed_numbers
, typed_dates AS (
    SELECT dty, dtm, make_date(
        2000 + try_cast(right(dty, 2) AS INT),
        nullif(if(number BETWEEN 0 AND 12, floor(number + 0.5), 6)::INT, 0),
        1
    ) AS date
    FROM (
        SELECT index_dty AS dty, index_dtm AS dtm FROM adult_export
        UNION SELECT vacc_dty, vacc_dtm FROM adult_export
        UNION SELECT reinf_dty, reinf_dtm FROM adult_export
        UNION SELECT med_dty, med_dtm FROM adult_export
    ) LEFT JOIN typed_numbers ON value = dtm
    WHERE right(dty, 2) IN ('19', '20', '21', '22', '23', '24', '25')
),
dated_export AS (
    SELECT e.*, i.date AS index_date, v.date AS vacc_date, r.date AS reinf_date, m.date AS med_date
    FROM adult_export e
    LEFT JOIN typed_dates i ON i.dty = index_dty AND i.dtm IS NOT DISTINCT FROM index_dtm
    LEFT JOIN typed_dates v ON v.dty = vacc_dty AND v.dtm IS NOT DISTINCT FROM vacc_dtm
    LEFT JOIN typed_dates r ON r.dty = reinf_dty AND r.dtm IS NOT DISTINCT FROM reinf_dtm
    LEFT JOIN typed_dates m ON m.dty = med_dty AND m.dtm IS NOT DISTINCT FROM med_dtm
),
infections AS (
    SELECT record_id, index_date AS date FROM dated_export
    WHERE infect_yn = '1' AND index_date IS NOT NULL
    UNION
    SELECT record_id, reinf_date FROM dated_export WHERE reinf_yn = '1' AND reinf_date IS NOT NULL
)
