-- Order ids delivered more than once with different totals or client spellings.
SELECT order_id, count(DISTINCT txn_id) AS events, count(DISTINCT order_total) AS totals,
       count(DISTINCT client) AS spellings
FROM order_events WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT order_total) > 1 OR count(DISTINCT client) > 1
