-- Bin counts of seven raw or logged variables of the model rows (1-2-5 widths, right-closed bins).
WITH base AS (SELECT DISTINCT ON (product_id, month) * FROM product_stats WHERE category = 'Men' AND orders > 0),
long AS (
    SELECT variable, value FROM (
        SELECT 'avg_rating' AS variable, CASE WHEN NOT isnan(avg_rating) THEN avg_rating END AS value FROM base
        UNION ALL SELECT 'review_count', CAST(review_count AS DOUBLE) FROM base
        UNION ALL SELECT 'ln(avg_price)', CASE WHEN avg_price > 0 AND NOT isnan(avg_price) THEN ln(avg_price) END FROM base
        UNION ALL SELECT 'orders', CAST(orders AS DOUBLE) FROM base
        UNION ALL SELECT 'ln(review_count)', CASE WHEN review_count > 0 THEN ln(review_count) END FROM base
        UNION ALL SELECT 'ln(revenue)', CASE WHEN revenue > 0 AND NOT isnan(revenue) THEN ln(revenue) END FROM base
        UNION ALL SELECT 'ln(orders)', CASE WHEN orders > 0 THEN ln(orders) END FROM base)
    WHERE value IS NOT NULL),
st AS (
    SELECT variable, min(value) AS mn, max(value) AS mx, count(*) AS m FROM long GROUP BY variable),
w1 AS (
    SELECT *, (mx - mn) / ceil(log2(m) + 1) AS raw, pow(10.0, floor(log10((mx - mn) / ceil(log2(m) + 1)))) AS e
    FROM st),
w AS (
    SELECT variable, CASE WHEN mx = mn THEN 1.0 WHEN e >= raw THEN e WHEN 2 * e >= raw THEN 2 * e
                          WHEN 5 * e >= raw THEN 5 * e ELSE 10 * e END AS w
    FROM w1),
edges AS (SELECT w.variable, w.w, floor(st.mn / w.w) * w.w AS lo FROM w JOIN st USING (variable)),
b0 AS (
    SELECT l.variable, l.value, e.w, e.lo, greatest(ceil((l.value - e.lo) / e.w), 1) AS b
    FROM long l JOIN edges e USING (variable)),
binned AS (
    SELECT variable, CAST(CASE WHEN b > 1 AND value <= lo + (b - 1) * w THEN b - 1 ELSE b END AS INTEGER) AS bin
    FROM b0),
counts AS (SELECT variable, bin, count(*) AS rows FROM binned GROUP BY ALL),
top AS (SELECT variable, max(bin) AS top FROM counts GROUP BY variable),
grid AS (SELECT t.variable, CAST(unnest(range(1, t.top + 1)) AS INTEGER) AS bin FROM top t)
SELECT g.variable, g.bin, e.lo + (g.bin - 1) * e.w AS lower, e.lo + g.bin * e.w AS upper, coalesce(c.rows, 0) AS rows
FROM grid g JOIN edges e USING (variable) LEFT JOIN counts c USING (variable, bin)
