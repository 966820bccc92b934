-- Page-view client names that match no active client, with distinct views and visitors.
WITH c AS (SELECT cluster, client_id AS id, lower(name) AS name FROM shard_clients WHERE enabled = 1 AND parent_client_id IS NULL),
v AS (SELECT DISTINCT ON (view_id) view_id, visitor_id, lower(client) AS client FROM page_views)
SELECT client, count(*) AS views, count(DISTINCT visitor_id) AS visitors FROM v
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.name = v.client)
GROUP BY client
