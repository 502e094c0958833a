-- Cities with trimmed text and the population as a number.
SELECT * REPLACE (
    trim(country, ' ') AS country, trim(iso_currency, ' ') AS iso_currency,
    trim(iso_country, ' ') AS iso_country, trim(city, ' ') AS city,
    CASE WHEN regexp_full_match(city_population, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(try_cast(city_population AS DECIMAL(38, 0)) AS BIGINT) END AS city_population
), TIMESTAMP '2023-02-01' AS _load_ts, 'COUNTRY' AS _source_table
FROM raw_country
