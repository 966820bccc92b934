-- Per owner: entries, followed, without button, kept and unfollow candidates.
WITH marked AS (
    SELECT owner_id,
           string_split(regexp_replace(html, '(<a\s(?:[^>]*?\s)?class\s*=\s*"(?:[^"]*\s)?acct-link(?:\s[^"]*)?")', chr(1) || '\1', 'g'), chr(1)) AS parts
    FROM follow_pages),
pieces AS (
    SELECT owner_id, generate_subscripts(parts, 1) AS i, unnest(parts) AS piece FROM marked),
entries AS (
    SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY i) AS BIGINT) AS position,
           CASE WHEN regexp_matches(piece, '^<a\s(?:[^>]*?\s)?title\s*=\s*"([^"]*)"')
                THEN regexp_extract(piece, '^<a\s(?:[^>]*?\s)?title\s*=\s*"([^"]*)"', 1) END AS user_name,
           CASE WHEN regexp_matches(piece, '<button\b[^>]*>')
                THEN trim(regexp_extract(piece, '(?s)<button\b[^>]*>(.*?)</button>', 1)) END AS status
    FROM pieces WHERE i > 1),
flagged AS (
    SELECT e.*, EXISTS (SELECT 1 FROM keep_list k WHERE k.owner_id = e.owner_id AND k.user_name = e.user_name) AS kept
    FROM entries e)
SELECT owner_id, count(position) AS entries,
       count(*) FILTER (WHERE status = 'Following') AS following,
       count(*) FILTER (WHERE position IS NOT NULL AND status IS NULL) AS no_button,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE status = 'Following' AND NOT kept AND position <= 1000) AS candidates
FROM (SELECT DISTINCT owner_id FROM follow_pages) LEFT JOIN flagged USING (owner_id) GROUP BY owner_id
