-- Kinds of syndicated content that active clients are set up to receive but that no page view of theirs showed.
WITH clients AS (SELECT DISTINCT lower(name) AS client FROM shard_clients WHERE enabled = 1 AND parent_client_id IS NULL AND name IS NOT NULL),
sites AS (SELECT lower(r.name) AS client, r FROM (SELECT unnest(records) AS r FROM crm_site_pages)),
received AS (
    SELECT client, 'curations' AS kind FROM sites WHERE r.receive_curations
    UNION SELECT client, 'qa' FROM sites WHERE r.receive_qa
    UNION SELECT client, 'reviews' FROM sites WHERE r.receive_reviews),
views AS (SELECT lower(client) AS client, lower(product) AS kind, view_id, CAST(ts AS DATE) AS date
          FROM page_views WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01')
SELECT client, r.kind, count(DISTINCT view_id) AS client_views, max(date) AS last_date
FROM clients JOIN received r USING (client) LEFT JOIN views v USING (client)
GROUP BY client, r.kind HAVING NOT coalesce(bool_or(v.kind = r.kind), false)
