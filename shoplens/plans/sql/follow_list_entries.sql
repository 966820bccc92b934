-- Entries of saved follow-list pages: position, user name and button status.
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
    FROM pieces WHERE i > 1)
SELECT owner_id, position, user_name, status FROM entries
