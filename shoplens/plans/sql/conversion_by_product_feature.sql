-- Per client, day and feature: visitors, visitors who bought that day, and their distinct orders.
WITH seen AS (
    SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, lower(product) AS feature, visitor_id
    FROM page_views
    WHERE product IS NOT NULL
      AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'),
ev AS (
    SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id, order_id
    FROM order_events
    WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00')
SELECT s.client, s.date, s.feature,
       count(DISTINCT s.visitor_id) AS visitors,
       count(DISTINCT CASE WHEN e.client IS NOT NULL THEN s.visitor_id END) AS buyers,
       count(DISTINCT e.order_id) AS orders
FROM seen s LEFT JOIN ev e ON s.client = e.client AND s.date = e.date AND s.visitor_id = e.visitor_id
GROUP BY s.client, s.date, s.feature
