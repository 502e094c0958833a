-- The staged members as an analyst sees them.
SELECT * EXCLUDE (_load_ts, _source_table) REPLACE (
    '**MASKED**' AS first_name, '**MASKED**' AS last_name, '**MASKED**' AS e_mail, '**MASKED**' AS phone_number,
    DATE '1900-01-01' AS birthday_date
)
FROM staged_members
