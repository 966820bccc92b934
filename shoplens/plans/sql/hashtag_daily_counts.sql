-- Posts per UTC day and lower-cased hashtag.
WITH parsed AS (
    SELECT seq, captured_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$.id') AS BIGINT) END AS post_id,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN json_extract_string(payload, '$.created_at') END AS created_raw
    FROM post_captures),
lines AS (
    SELECT post_id,
           CAST(strptime(created_raw, '%a %b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) AT TIME ZONE 'UTC' AS created_at,
           json_extract_string(payload, '$.text') AS text,
           json_extract_string(payload, '$.lang') AS lang,
           CAST(json_extract(payload, '$.user.id') AS BIGINT) AS user_id,
           json_extract_string(payload, '$.user.screen_name') AS screen_name,
           CAST(json_extract(payload, '$.user.followers_count') AS BIGINT) AS followers_count,
           CAST(json_extract(payload, '$.coordinates.lon') AS DOUBLE) AS lon,
           CAST(json_extract(payload, '$.coordinates.lat') AS DOUBLE) AS lat,
           coalesce(CAST(json_extract(payload, '$.hashtags') AS VARCHAR[]), []) AS hashtags,
           CAST(json_extract(payload, '$.repost_count') AS BIGINT) AS repost_count,
           seq, captured_at
    FROM parsed
    WHERE post_id IS NOT NULL
      AND regexp_full_match(created_raw, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
      AND try_strptime(created_raw, '%a %b %d %H:%M:%S +0000 %Y') IS NOT NULL),
posts AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq) = 1),
tags AS (SELECT post_id, created_at, unnest(list_distinct(list_transform(hashtags, lambda x: lower(x)))) AS hashtag FROM posts)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, hashtag, count(*) AS posts
FROM tags WHERE hashtag IS NOT NULL GROUP BY ALL
