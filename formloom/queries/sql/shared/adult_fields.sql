-- The first definition of each adult field.
adult_fields AS (
    SELECT * FROM data_dictionary WHERE cohort = 'adult'
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY line_no) = 1
)
