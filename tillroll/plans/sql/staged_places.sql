-- Selling places with trimmed text.
SELECT * REPLACE (
    trim(placekey, ' ') AS placekey, trim(location_name, ' ') AS location_name, trim(city, ' ') AS city,
    trim(region, ' ') AS region, trim(iso_country_code, ' ') AS iso_country_code, trim(country, ' ') AS country
), TIMESTAMP '2023-02-01' AS _load_ts, 'LOCATION' AS _source_table
FROM raw_location
