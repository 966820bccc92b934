-- Revenue per client, day and currency over all order events, redeliveries counted once.
WITH ev AS (SELECT DISTINCT ON (txn_id) * FROM order_events)
SELECT lower(client) AS client, CAST(ts AS DATE) AS date, currency, count(*) AS events,
       count(DISTINCT order_id) AS orders, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
FROM ev GROUP BY lower(client), CAST(ts AS DATE), currency
