-- Share of buyers among visitor-days that saw the feature and among the others, per client.
WITH days AS (
    SELECT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id, coalesce(bool_or(lower(product) = 'curations'), false) AS saw
    FROM page_views WHERE visitor_id IS NOT NULL AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01' GROUP BY ALL),
buyers AS (SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id, true AS bought FROM order_events),
counts AS (
    SELECT client, count(*) FILTER (saw) AS exposed, count(*) FILTER (saw AND bought) AS exposed_buyers,
           count(*) FILTER (NOT saw) AS unexposed, count(*) FILTER (NOT saw AND bought) AS unexposed_buyers
    FROM days LEFT JOIN buyers USING (client, date, visitor_id) GROUP BY client),
rates AS (SELECT *, exposed_buyers / nullif(exposed, 0) AS p1, unexposed_buyers / nullif(unexposed, 0) AS p2 FROM counts),
margins AS (SELECT *, 1.959964 * sqrt(p1 * (1 - p1) / nullif(exposed, 0) + p2 * (1 - p2) / nullif(unexposed, 0)) AS margin FROM rates)
SELECT client, exposed, exposed_buyers, unexposed, unexposed_buyers, p1 AS exposed_rate, p2 AS unexposed_rate,
       p1 - p2 AS lift, p1 - p2 - margin AS ci_low, p1 - p2 + margin AS ci_high
FROM margins
