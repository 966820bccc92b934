-- Conversion report rows, days and dates of every client in the newly loaded client table.
WITH loaded AS (
    WITH c AS (SELECT cluster, client_id AS id, lower(name) AS name FROM shard_clients WHERE enabled = 1 AND parent_client_id IS NULL),
    sites AS (
        SELECT response_id, r.site_id, r.name AS site_name, lower(r.name) AS name_key, r.account_id, r.platform,
               r.receive_brand_answers, r.receive_brand_responses, r.receive_curations, r.receive_qa, r.receive_reviews,
               r.send_curations, r.send_qa, r.send_reviews,
               r.account.name AS account_name, r.account.type AS account_type, r.account.industry AS account_industry,
               r.account.billing_id AS account_billing_id, r.account.vertical AS account_vertical,
               r.account.sub_vertical AS account_sub_vertical, r.account.billing_account_name AS account_billing_account_name,
               r.account.billing_country AS account_billing_country, r.account.shipping_country AS account_shipping_country,
               r.account.account_score AS account_account_score, r.account.segment AS account_segment,
               r.account.region AS account_region, r.account.sub_region AS account_sub_region,
               r.account.country_code AS account_country_code, r.account.company_size AS account_company_size,
               r.account.website AS account_website, r.account.engagement_tier AS account_engagement_tier,
               r.account.classification AS account_classification, r.account.account_tier AS account_account_tier,
               r.account.booked_amount AS account_booked_amount, r.account.currency AS account_currency,
               r.account.parent.name AS account_parent_name, r.account.owner.name AS account_owner_name,
               r.account.director.name AS account_director_name, r.account.partner.name AS account_partner_name
        FROM (SELECT response_id, unnest(records) AS r FROM crm_site_pages)),
    j AS (
        SELECT c.cluster, c.id, c.name, s.*
        FROM c LEFT JOIN sites s ON c.name = s.name_key
        WHERE c.name IS NULL OR c.name NOT IN (SELECT name FROM blocklist WHERE name IS NOT NULL)),
    k AS (
        SELECT * FROM j
        WHERE account_id IS DISTINCT FROM '0017Q00001XJunkAAB'
          AND (account_type IN ('Customer', 'Network Customer', 'Cross-Sell', 'Prospect')
               OR account_id = '0017Q00001PtnrAAC'))
    SELECT k.id, k.name, k.cluster, account_billing_id AS billing_id, account_name, account_parent_name AS parent_account,
           account_type,
           CASE WHEN account_id = '0017Q00001PtnrAAC' THEN 'partner' ELSE account_vertical END AS vertical,
           account_industry AS industry, account_sub_vertical AS sub_vertical,
           account_director_name AS success_director, account_owner_name AS account_owner,
           CAST(round(account_booked_amount * r.to_base, 2) AS DECIMAL(18,2)) AS booked_amount,
           account_billing_account_name AS billing_account_name, site_id,
           account_billing_country AS billing_country, account_shipping_country AS shipping_country,
           account_account_score AS account_score, account_partner_name AS client_partner, 0 AS opt_in,
           account_segment AS segment, account_region AS region, account_sub_region AS sub_region,
           account_country_code AS country_code, account_company_size AS company_size,
           account_classification AS classification, account_website AS website,
           account_engagement_tier AS engagement_tier, account_account_tier AS account_tier, platform,
           receive_brand_answers, receive_brand_responses, receive_curations, receive_qa, receive_reviews,
           send_curations, send_qa, send_reviews
    FROM k LEFT JOIN fx_rates r ON k.account_currency = r.currency),
report AS (
    WITH v AS (
        SELECT DISTINCT lower(client) AS client, CAST(ts AS DATE) AS date, visitor_id
        FROM page_views
        WHERE lower(product) = 'curations'
          AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'),
    att AS (
        SELECT o.client, lower(o.client) AS client_key, CAST(o.ts AS DATE) AS date, o.visitor_id, o.order_id, o.order_total, o.currency
        FROM order_events o
        WHERE o.ts >= TIMESTAMP '2024-01-01 00:00:00' AND o.ts < TIMESTAMP '2024-04-01 00:00:00'
          AND EXISTS (SELECT 1 FROM v WHERE v.client = lower(o.client) AND v.date = CAST(o.ts AS DATE)
                      AND v.visitor_id = o.visitor_id)),
    vis AS (SELECT client, date, count(visitor_id) AS total_visitors FROM v GROUP BY client, date),
    ord AS (SELECT client_key AS client, date, count(DISTINCT order_id) AS total_orders FROM att GROUP BY client_key, date),
    lines AS (SELECT DISTINCT client, date, order_id, order_total, currency FROM att),
    rev AS (SELECT lower(client) AS client, date, currency AS total_currency, sum(order_total) AS total_revenue
            FROM lines GROUP BY lower(client), date, currency)
    SELECT vis.client, vis.date, vis.total_visitors, coalesce(ord.total_orders, 0) AS total_orders,
           CAST(coalesce(rev.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue, rev.total_currency
    FROM vis LEFT JOIN ord ON vis.client = ord.client AND vis.date = ord.date
    LEFT JOIN rev ON vis.client = rev.client AND vis.date = rev.date)
SELECT c.client, count(r.client) AS report_rows, count(DISTINCT r.date) AS days, min(r.date) AS first_date, max(r.date) AS last_date
FROM (SELECT DISTINCT name AS client FROM loaded) c LEFT JOIN report r ON r.client = c.client
GROUP BY c.client
