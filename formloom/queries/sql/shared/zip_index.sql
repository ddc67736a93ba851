divisions (region, states) AS (
    VALUES ('Northeast: New England', 'CT MA ME NH RI VT'),
        ('Northeast: Middle Atlantic', 'NJ NY PA'),
        ('Midwest: East North Central', 'IL IN MI OH WI'),
        ('Midwest: West North Central', 'IA KS MN MO ND NE SD'),
        ('South: South Atlantic', 'DC DE FL GA MD NC SC VA WV'),
        ('South: East South Central', 'AL KY MS TN'),
        ('South: West South Central', 'AR LA OK TX'),
        ('West: Mountain', 'AZ CO ID MT NM NV UT WY'),
        ('West: Pacific', 'AK CA HI OR WA')
),
zip_states AS (
    SELECT zip_key, state, min(line_no) AS line_no
    FROM (
        SELECT repeat('0', 5 - length(zip)) || zip AS padded,
            unnest([padded, padded[:3]]) AS zip_key, state, line_no
        FROM zip_lookup WHERE zip <> '' AND state <> ''
    )
    GROUP BY ALL
),
zip_index AS (
    SELECT zip_key, region_state, region
    FROM (
        SELECT zip_key, string_agg(state, '/' ORDER BY line_no) AS region_state
        FROM zip_states GROUP BY ALL
    )
    LEFT JOIN (SELECT region, unnest(string_split(states, ' ')) AS region_state FROM divisions)
        USING (region_state)
)
