-- Distinct visitors who saw the feature per client and day, over all days.
SELECT lower(client) AS client, CAST(ts AS DATE) AS date, count(DISTINCT visitor_id) AS total_visitors
FROM page_views WHERE lower(product) = 'curations'
GROUP BY lower(client), CAST(ts AS DATE)
