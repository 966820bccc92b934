-- Active clients with no page view in the span under their lower-cased name.
WITH c AS (SELECT cluster, client_id AS id, lower(name) AS name FROM shard_clients WHERE enabled = 1 AND parent_client_id IS NULL)
SELECT cluster, id, name FROM c
WHERE NOT EXISTS (
    SELECT 1 FROM page_views v
    WHERE lower(v.client) = c.name
      AND v.ts >= TIMESTAMP '2024-01-01 00:00:00' AND v.ts < TIMESTAMP '2024-04-01 00:00:00')
