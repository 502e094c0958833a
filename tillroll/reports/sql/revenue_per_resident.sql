-- Each city's revenue of 2022 per thousand residents.
SELECT city, country, iso_currency, city_population, count(DISTINCT p.location_id) AS location_count,
    count(DISTINCT f.location_id) AS selling_locations, CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
    CAST(CAST(revenue * 100 AS HUGEINT) * 1000000
         // nullif(CAST(greatest(city_population, 0)::HUGEINT * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS revenue_per_thousand
FROM places_with_city_facts p
LEFT JOIN fact_lines f ON f.location_id = p.location_id AND year(order_date) = 2022
GROUP BY city, country, iso_currency, city_population
