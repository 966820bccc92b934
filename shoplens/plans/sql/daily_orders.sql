-- Distinct orders of exposed visitors, per client and day.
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
                  AND v.visitor_id = o.visitor_id))
SELECT client_key AS client, date, count(DISTINCT order_id) AS total_orders FROM att GROUP BY client_key, date
