-- The usable reviews per brand of their order, language and source.
WITH reviews AS (
    SELECT *
    FROM (
        SELECT DISTINCT review_id, order_id, trim(review_language, ' ') AS review_language,
            trim(review_source, ' ') AS review_source, trim(review, ' ') AS review
        FROM raw_truck_reviews WHERE review_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY review_id) = 1
),
brands AS (
    SELECT DISTINCT order_id, truck_brand_name
    FROM fact_lines JOIN usable_items USING (menu_item_id) WHERE truck_brand_name IS NOT NULL
)
SELECT truck_brand_name, review_language, review_source, count(*) AS review_count,
    count(DISTINCT order_id) AS order_count, count(*) - count(nullif(review, '')) AS blank_count,
    CAST(coalesce(sum(length(review)), 0) AS BIGINT) AS text_length
FROM reviews LEFT JOIN brands USING (order_id) GROUP BY ALL
