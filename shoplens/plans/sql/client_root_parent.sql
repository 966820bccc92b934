-- Every shard client's top-level parent on its shard, following parent links.
WITH RECURSIVE chain AS (
    SELECT cluster, client_id AS start, client_id AS cur, parent_client_id AS nxt, 0 AS depth
    FROM shard_clients
    UNION ALL
    SELECT c.cluster, c.start, s.client_id, s.parent_client_id, c.depth + 1
    FROM chain c JOIN shard_clients s ON s.cluster = c.cluster AND s.client_id = c.nxt
    WHERE c.depth <= (SELECT count(*) FROM shard_clients)
),
last AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY cluster, start ORDER BY depth DESC) = 1)
SELECT cluster, start AS client_id,
       CASE WHEN depth > (SELECT count(*) FROM shard_clients) THEN NULL ELSE cur END AS root_id,
       CAST(CASE WHEN depth > (SELECT count(*) FROM shard_clients) THEN NULL ELSE depth END AS INTEGER) AS depth,
       nxt IS NOT NULL AS broken
FROM last
