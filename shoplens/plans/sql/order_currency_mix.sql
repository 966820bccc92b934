-- Per client and currency: distinct orders and revenue, in own and reporting currency.
WITH ev AS (SELECT DISTINCT ON (txn_id) * FROM order_events),
mix AS (
    SELECT lower(client) AS client, currency, count(DISTINCT order_id) AS orders,
           CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
    FROM ev GROUP BY lower(client), currency)
SELECT m.client, m.currency, m.orders, m.revenue,
       CAST(round(m.revenue * r.to_base, 2) AS DECIMAL(38,2)) AS revenue_base
FROM mix m LEFT JOIN fx_rates r ON m.currency = r.currency
