study_groups (infect_yn, acute_yn, study_grp) AS (
    VALUES ('1', '1', 'Acute Infected'), ('0', '1', 'Acute Uninfected'),
        ('1', '0', 'Post-acute Infected'), ('0', '0', 'Post-acute Uninfected')
)
