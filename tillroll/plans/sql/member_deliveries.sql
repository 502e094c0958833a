-- Every delivery of the members, cleaned.
SELECT * REPLACE (
    trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
    trim(city, ' ') AS city, trim(country, ' ') AS country,
    trim(postal_code, ' ') AS postal_code, trim(preferred_language, ' ') AS preferred_language,
    trim(gender, ' ') AS gender, trim(favourite_brand, ' ') AS favourite_brand,
    trim(marital_status, ' ') AS marital_status, trim(e_mail, ' ') AS e_mail,
    trim(phone_number, ' ') AS phone_number,
    CASE WHEN regexp_full_match(children_count, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(try_cast(children_count AS DECIMAL(38, 0)) AS BIGINT) END AS children_count,
    coalesce(load_ts, TIMESTAMP '2022-01-01') AS load_ts
)
FROM (SELECT * FROM raw_customer_loyalty UNION ALL BY NAME SELECT * FROM raw_customer_reloads)
