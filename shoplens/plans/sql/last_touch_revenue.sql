-- Revenue by the product feature that the buyer last saw on the client's site in the week before.
WITH orders AS (
    SELECT DISTINCT txn_id, lower(client) AS client, ts, visitor_id, order_id, order_total, currency
    FROM order_events WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01'),
touched AS (
    SELECT o.txn_id, arg_max(lower(v.product), (v.ts, v.view_id)) AS feature
    FROM orders o JOIN page_views v ON lower(v.client) = o.client AND v.visitor_id = o.visitor_id
        AND v.ts <= o.ts AND v.ts >= o.ts - INTERVAL 168 HOUR
    WHERE v.product IS NOT NULL GROUP BY o.txn_id)
SELECT client, feature, currency, count(DISTINCT order_id) AS orders, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
FROM orders LEFT JOIN touched USING (txn_id) GROUP BY client, feature, currency
