-- Daily exposed visitors, attributed orders and revenue per currency for one client.
WITH v AS (
    SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id
    FROM page_views
    WHERE lower(product) = 'curations' AND lower(client) = 'kestrelhome'
      AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'),
att AS (
    SELECT o.client, lower(o.client) AS client_key, CAST(o.ts AS DATE) AS date, o.visitor_id, o.order_id, o.order_total, o.currency
    FROM order_events o
    WHERE lower(o.client) = 'kestrelhome' AND o.ts >= TIMESTAMP '2024-01-01 00:00:00' AND o.ts < TIMESTAMP '2024-04-01 00:00:00'
      AND EXISTS (SELECT 1 FROM v WHERE v.client = lower(o.client) AND v.date = CAST(o.ts AS DATE)
                  AND v.visitor_id = o.visitor_id)),
vis AS (SELECT client, date, count(visitor_id) AS total_visitors FROM v GROUP BY client, date),
ord AS (SELECT client_key AS client, date, count(DISTINCT order_id) AS total_orders FROM att GROUP BY client_key, date),
lines AS (SELECT DISTINCT client, date, order_id, order_total, currency FROM att),
rev AS (SELECT lower(client) AS client, date, currency AS total_currency, sum(order_total) AS total_revenue
        FROM lines GROUP BY lower(client), date, currency)
SELECT vis.client, vis.date, vis.total_visitors, coalesce(ord.total_orders, 0) AS total_orders,
       CAST(coalesce(rev.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue, rev.total_currency
FROM vis LEFT JOIN ord ON vis.client = ord.client AND vis.date = ord.date
LEFT JOIN rev ON vis.client = rev.client AND vis.date = rev.date
