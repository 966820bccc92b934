-- Per retailer and month: products, with orders, with reviews, usable by the model, and total orders.
WITH r AS (SELECT DISTINCT ON (product_id, month) * FROM product_stats)
SELECT retailer, month, count(*) AS products,
       count(*) FILTER (WHERE orders > 0) AS with_orders,
       count(*) FILTER (WHERE review_count > 0) AS with_reviews,
       count(*) FILTER (WHERE orders > 0 AND product_views > 0 AND review_count > 0 AND avg_price > 0
                              AND NOT isnan(avg_price) AND avg_rating IS NOT NULL AND NOT isnan(avg_rating)) AS modelable,
       CAST(sum(orders) AS BIGINT) AS orders_total
FROM r GROUP BY retailer, month
