-- Every non-empty cell outside the id columns. A change is numbered by its id.
cells AS NOT MATERIALIZED (
    SELECT * FROM (
        UNPIVOT (SELECT 'adult' AS source, row_number() OVER () AS row_no, * FROM adult_export)
        ON COLUMNS(lambda c: c NOT SIMILAR TO 'source|row_no|record_id|redcap_.*')
    ) WHERE value <> ''
    UNION ALL BY NAME
    SELECT * FROM (
        UNPIVOT (SELECT 'prior' AS source, row_number() OVER () AS row_no, * FROM adult_export_prior)
        ON COLUMNS(lambda c: c NOT SIMILAR TO 'source|row_no|record_id|redcap_.*')
    ) WHERE value <> ''
    UNION ALL BY NAME
    SELECT * FROM (
        UNPIVOT (
            SELECT DISTINCT 'changes' AS source, change_id AS row_no,
                * EXCLUDE (change_id, saved_at, received_at, change_kind)
            FROM adult_increments WHERE change_kind <> 'delete'
        )
        ON COLUMNS(lambda c: c NOT SIMILAR TO 'source|row_no|record_id|redcap_.*')
    ) WHERE value <> ''
    UNION ALL BY NAME
    SELECT * FROM (
        UNPIVOT (SELECT 'pediatric' AS source, row_number() OVER () AS row_no, * FROM pediatric_export)
        ON COLUMNS(lambda c: c NOT SIMILAR TO 'source|row_no|record_id|redcap_.*')
    ) WHERE value <> ''
    UNION ALL BY NAME
    SELECT * FROM (
        UNPIVOT (SELECT 'pregnancy' AS source, row_number() OVER () AS row_no, * FROM pregnancy_export)
        ON COLUMNS(lambda c: c NOT SIMILAR TO 'source|row_no|record_id|redcap_.*')
    ) WHERE value <> ''
)
