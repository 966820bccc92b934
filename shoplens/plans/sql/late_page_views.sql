-- Per day: deduplicated views, views more than a day late, and the largest delay in seconds.
WITH v AS (SELECT DISTINCT ON (view_id) view_id, ts, received_at FROM page_views)
SELECT CAST(ts AS DATE) AS date, count(*) AS views,
       count(*) FILTER (WHERE date_diff('microsecond', ts, received_at) > 86400000000) AS late,
       CAST(floor(max(date_diff('microsecond', ts, received_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM v GROUP BY CAST(ts AS DATE)
