-- Per CRM query: pages, records read, declared total and whether the paging is complete.
WITH meta AS (
    SELECT response_id, done, total_size, len(records) AS n,
           coalesce(sum(CAST(done AS INTEGER)) OVER (ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS query_no
    FROM crm_site_pages)
SELECT min(response_id) AS first_response_id, count(*) AS pages, CAST(sum(n) AS BIGINT) AS records_read,
       max(total_size) AS total_size,
       sum(n) = max(total_size) AND min(total_size) = max(total_size) AND max(CAST(done AS INTEGER)) = 1 AS complete
FROM meta GROUP BY query_no
