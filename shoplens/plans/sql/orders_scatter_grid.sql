-- Counts and mean log orders on a 20 x 20 grid against six predictors.
WITH base AS (SELECT DISTINCT ON (product_id, month) * FROM product_stats WHERE category = 'Men' AND orders > 0),
long AS (
    SELECT variable, x, ln(orders) AS y FROM (
        SELECT 'ln(sessions)' AS variable, CASE WHEN sessions > 0 THEN ln(sessions) END AS x, orders FROM base
        UNION ALL SELECT 'ln(avg_price)', CASE WHEN avg_price > 0 AND NOT isnan(avg_price) THEN ln(avg_price) END, orders FROM base
        UNION ALL SELECT 'ln(review_count)', CASE WHEN review_count > 0 THEN ln(review_count) END, orders FROM base
        UNION ALL SELECT 'avg_rating', CASE WHEN NOT isnan(avg_rating) THEN avg_rating END, orders FROM base
        UNION ALL SELECT 'ln(revenue)', CASE WHEN revenue > 0 AND NOT isnan(revenue) THEN ln(revenue) END, orders FROM base
        UNION ALL SELECT 'ln(product_views)', CASE WHEN product_views > 0 THEN ln(product_views) END, orders FROM base)
    WHERE x IS NOT NULL),
st AS (SELECT variable, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM long GROUP BY variable),
cut AS (
    SELECT l.variable,
           CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor(20 * (x - x0) / (x1 - x0)), 19) END AS INTEGER) AS x_bin,
           CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor(20 * (y - y0) / (y1 - y0)), 19) END AS INTEGER) AS y_bin, y
    FROM long l JOIN st USING (variable))
SELECT variable, x_bin, y_bin, count(*) AS rows, avg(y) AS mean_y FROM cut GROUP BY ALL
