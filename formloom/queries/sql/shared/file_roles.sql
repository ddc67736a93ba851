file_roles (role, pattern) AS (
    VALUES ('dictionary', 'STUDY*_DataDictionary_*.csv'), ('event_map', 'STUDY*_eventmap_*.csv'),
        ('export', '*redcap_data.tsv')
)
