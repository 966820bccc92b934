-- Per client over the span: active days, exposed and buying visitor-days, orders and converted revenue.
WITH v AS (
    SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id
    FROM page_views
    WHERE lower(product) = 'curations'
      AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'),
att AS (
    SELECT o.client, lower(o.client) AS client_key, CAST(o.ts AS DATE) AS date, o.visitor_id, o.order_id,
           o.order_total, o.currency
    FROM order_events o
    WHERE o.ts >= TIMESTAMP '2024-01-01 00:00:00' AND o.ts < TIMESTAMP '2024-04-01 00:00:00'
      AND EXISTS (SELECT 1 FROM v WHERE v.client = lower(o.client) AND v.date = CAST(o.ts AS DATE)
                  AND v.visitor_id = o.visitor_id)),
lines AS (SELECT DISTINCT client, client_key, date, order_id, order_total, currency FROM att),
exposure AS (SELECT client, count(DISTINCT date) AS active_days, count(visitor_id) AS visitor_days FROM v GROUP BY client),
buyers AS (SELECT client_key, count(*) AS buyer_days FROM (SELECT DISTINCT client_key, date, visitor_id FROM att) GROUP BY client_key),
money AS (
    SELECT l.client_key, count(DISTINCT l.order_id) AS orders,
           CAST(sum(CAST(round(l.order_total * r.to_base, 2) AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue_base,
           count(*) FILTER (WHERE round(l.order_total * r.to_base, 2) IS NULL) AS unconverted_lines
    FROM lines l LEFT JOIN fx_rates r ON l.currency = r.currency GROUP BY l.client_key)
SELECT e.client, e.active_days, e.visitor_days, coalesce(b.buyer_days, 0) AS buyer_days,
       coalesce(m.orders, 0) AS orders, m.revenue_base, coalesce(m.unconverted_lines, 0) AS unconverted_lines,
       CASE WHEN e.visitor_days = 0 THEN NULL ELSE coalesce(b.buyer_days, 0) / e.visitor_days END AS conversion_rate
FROM exposure e LEFT JOIN buyers b ON e.client = b.client_key LEFT JOIN money m ON e.client = m.client_key
