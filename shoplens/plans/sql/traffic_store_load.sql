-- Events, repeated deliveries and clients per table and event day.
SELECT 'page_views' AS table_name, CAST(ts AS DATE) AS date, count(DISTINCT view_id) AS events, count(*) - count(DISTINCT view_id) AS copies,
    count(DISTINCT lower(client)) AS clients FROM page_views GROUP BY CAST(ts AS DATE)
UNION ALL
SELECT 'order_events', CAST(ts AS DATE), count(DISTINCT txn_id), count(*) - count(DISTINCT txn_id), count(DISTINCT lower(client))
FROM order_events GROUP BY CAST(ts AS DATE)
