-- The usable places, with currency and population where their city has exactly one such pair.
SELECT p.*, c.iso_currency, c.city_population,
    TIMESTAMP '2023-02-01' AS _dw_load_ts, TIMESTAMP '2023-02-01' AS _dw_update_ts
FROM usable_places p
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT city, country, iso_currency, city_population FROM staged_countries)
    QUALIFY count(*) OVER (PARTITION BY city, country) = 1
) c USING (city, country)
