-- The usable members as each role sees them.
SELECT unnest(['admin', 'engineer']) AS role_name, customer_id, first_name, last_name, e_mail, phone_number,
    birthday_date, city, sign_up_date
FROM usable_members
UNION ALL
SELECT 'analyst', customer_id, '**MASKED**', '**MASKED**', '**MASKED**', '**MASKED**', DATE '1900-01-01', city,
    sign_up_date
FROM usable_members
