-- Distinct visitors who saw the feature, per client and day.
SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id
FROM page_views
WHERE lower(product) = 'curations' AND visitor_id IS NOT NULL
  AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
