-- Count, correlation and slope for every pair of the five model variables.
WITH base AS (SELECT DISTINCT ON (product_id, month) * FROM product_stats WHERE category = 'Men' AND orders > 0),
v AS (
    SELECT CASE WHEN orders > 0 THEN ln(orders) END AS log_orders,
           CASE WHEN product_views > 0 THEN ln(product_views) END AS log_product_views,
           CASE WHEN review_count > 0 THEN ln(review_count) END AS log_review_count,
           CASE WHEN NOT isnan(avg_rating) THEN avg_rating END AS avg_rating,
           CASE WHEN avg_price > 0 AND NOT isnan(avg_price) THEN ln(avg_price) END AS log_avg_price
    FROM base),
pairs AS (
    SELECT 'log_orders' AS var_a, 'log_product_views' AS var_b, log_orders AS a, log_product_views AS b FROM v
    UNION ALL SELECT 'log_orders', 'log_review_count', log_orders, log_review_count FROM v
    UNION ALL SELECT 'log_orders', 'avg_rating', log_orders, avg_rating FROM v
    UNION ALL SELECT 'log_orders', 'log_avg_price', log_orders, log_avg_price FROM v
    UNION ALL SELECT 'log_product_views', 'log_review_count', log_product_views, log_review_count FROM v
    UNION ALL SELECT 'log_product_views', 'avg_rating', log_product_views, avg_rating FROM v
    UNION ALL SELECT 'log_product_views', 'log_avg_price', log_product_views, log_avg_price FROM v
    UNION ALL SELECT 'log_review_count', 'avg_rating', log_review_count, avg_rating FROM v
    UNION ALL SELECT 'log_review_count', 'log_avg_price', log_review_count, log_avg_price FROM v
    UNION ALL SELECT 'avg_rating', 'log_avg_price', avg_rating, log_avg_price FROM v),
m AS (
    SELECT var_a, var_b, count(*) AS n, avg(a) AS ma, avg(b) AS mb FROM pairs
    WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY var_a, var_b),
s AS (
    SELECT p.var_a, p.var_b, sum((a - ma) * (a - ma)) AS xx, sum((b - mb) * (b - mb)) AS yy, sum((a - ma) * (b - mb)) AS xy
    FROM pairs p JOIN m USING (var_a, var_b) WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY p.var_a, p.var_b)
SELECT var_a, var_b, n, CASE WHEN n >= 2 AND xx > 0 AND yy > 0 THEN xy / sqrt(xx * yy) END AS correlation,
       CASE WHEN xx > 0 THEN xy / xx END AS slope
FROM m JOIN s USING (var_a, var_b)
