WITH
-- include: form_audit
, failures AS (
    SELECT source, form, n_rows - n_keys AS surplus,
        (SELECT min(line_no) FROM data_dictionary WHERE cohort = 'adult' AND form_name = form) AS line_no
    FROM form_audit WHERE n_rows > n_keys
),
verdicts AS (
    SELECT dt, count(form) = 0 AS published, count(form) AS n_failed_forms,
        coalesce(sum(surplus), 0)::BIGINT AS n_surplus_rows, arg_min(form, line_no) AS first_failed_form
    FROM (VALUES ('prior', '20240306'), ('adult', '20251206')) AS releases (source, dt)
    LEFT JOIN failures USING (source)
    GROUP BY dt
)
SELECT *, max(dt) FILTER (published) OVER (ORDER BY dt) AS latest_dt FROM verdicts
