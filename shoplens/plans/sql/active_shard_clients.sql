-- Enabled top-level clients of every shard, name lower-cased.
SELECT cluster, client_id AS id, lower(name) AS name FROM shard_clients WHERE enabled = 1 AND parent_client_id IS NULL
