-- Exact distinct visitors who saw the feature, per client and day.
SELECT lower(client) AS client, CAST(ts AS DATE) AS date, count(DISTINCT visitor_id) AS total_visitors
FROM page_views
WHERE lower(product) = 'curations'
  AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY lower(client), CAST(ts AS DATE)
