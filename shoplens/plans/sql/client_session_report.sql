-- Visits per client and day: runs of views with at most 30 minutes between them.
WITH views AS (
    SELECT DISTINCT view_id, lower(client) AS client, visitor_id, ts, coalesce(lower(product) = 'curations', false) AS feature
    FROM page_views WHERE visitor_id IS NOT NULL AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01'),
starts AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS first_view
    FROM views WINDOW w AS (PARTITION BY client, visitor_id ORDER BY ts, view_id)),
numbered AS (
    SELECT *, count(*) FILTER (first_view) OVER (PARTITION BY client, visitor_id ORDER BY ts, view_id) AS session FROM starts),
sessions AS (
    SELECT client, visitor_id, session, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS views, bool_or(feature) AS feature
    FROM numbered GROUP BY client, visitor_id, session)
SELECT s.client, CAST(first_ts AS DATE) AS date, count(*) AS sessions, CAST(sum(views) AS BIGINT) AS views, count(*) FILTER (views = 1) AS single_view,
    count(*) FILTER (feature) AS feature_sessions,
    count(*) FILTER (EXISTS (SELECT 1 FROM order_events o WHERE lower(o.client) = s.client AND o.visitor_id = s.visitor_id
        AND o.ts BETWEEN s.first_ts AND s.last_ts + INTERVAL 30 MINUTE)) AS order_sessions
FROM sessions s GROUP BY s.client, CAST(first_ts AS DATE)
