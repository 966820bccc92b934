-- The six commonest values of retailer and category, the rest pooled, NULL on its own row.
WITH long AS (
    SELECT 'retailer' AS column_name, retailer AS value FROM product_stats
    UNION ALL SELECT 'category', category FROM product_stats),
counts AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS r
    FROM counts WHERE value IS NOT NULL)
SELECT column_name, value, rows FROM ranked WHERE r <= 6
UNION ALL
SELECT column_name, '(Other)', sum(rows) FROM ranked WHERE r > 6 GROUP BY column_name
UNION ALL
SELECT column_name, value, rows FROM counts WHERE value IS NULL
