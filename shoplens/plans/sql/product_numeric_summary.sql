-- Min, interpolated quartiles, mean, max and missing count of every numeric product column.
WITH long AS (
    SELECT name AS column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
    FROM (
        SELECT * FROM (SELECT CAST(orders AS DOUBLE) AS orders, avg_rating, CAST(review_count AS DOUBLE) AS review_count,
                              avg_price, revenue, CAST(sessions AS DOUBLE) AS sessions,
                              CAST(product_views AS DOUBLE) AS product_views FROM product_stats)
        UNPIVOT INCLUDE NULLS (v FOR name IN (orders, avg_rating, review_count, avg_price, revenue, sessions, product_views))))
SELECT column_name, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) FILTER (WHERE value IS NULL) AS missing
FROM long GROUP BY column_name
