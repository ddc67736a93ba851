-- include: adult_fields
, listed_codes AS (
    SELECT field_name, trim(split_part(entry, ',', 1), ' ') AS code,
        arg_min(trim(substr(entry, instr(entry, ',') + 1), ' '), place) AS code_label
    FROM (
        SELECT field_name, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (
            SELECT field_name, string_split(
                if(field_type = 'yesno', '1,Yes|0,No', select_choices_or_calculations), '|'
            ) AS entries
            FROM adult_fields WHERE field_type IN ('radio', 'dropdown', 'yesno')
        )
    )
    WHERE contains(entry, ',')
    GROUP BY ALL
)
