-- The three conversion metrics in long form, without zero-filling.
WITH v AS (
    SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id
    FROM page_views
    WHERE lower(product) = 'curations'
      AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'),
att AS (
    SELECT o.client, lower(o.client) AS client_key, CAST(o.ts AS DATE) AS date, o.visitor_id, o.order_id, o.order_total, o.currency
    FROM order_events o
    WHERE o.ts >= TIMESTAMP '2024-01-01 00:00:00' AND o.ts < TIMESTAMP '2024-04-01 00:00:00'
      AND EXISTS (SELECT 1 FROM v WHERE v.client = lower(o.client) AND v.date = CAST(o.ts AS DATE)
                  AND v.visitor_id = o.visitor_id)),
lines AS (SELECT DISTINCT client, date, order_id, order_total, currency FROM att)
SELECT client, 'total_visitors' AS metric, date, CAST(NULL AS VARCHAR) AS currency,
       CAST(count(visitor_id) AS DECIMAL(28,2)) AS value
FROM v GROUP BY client, date
UNION ALL
SELECT client_key, 'total_orders', date, CAST(NULL AS VARCHAR), CAST(count(DISTINCT order_id) AS DECIMAL(28,2))
FROM att GROUP BY client_key, date
UNION ALL
SELECT lower(client), 'total_revenue', date, currency, CAST(sum(order_total) AS DECIMAL(28,2))
FROM lines GROUP BY lower(client), date, currency
