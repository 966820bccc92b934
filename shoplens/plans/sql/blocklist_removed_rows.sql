-- Joined client rows whose lower-cased name is on the blocklist exactly.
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
    FROM (SELECT response_id, unnest(records) AS r FROM crm_site_pages))
SELECT c.cluster, c.id, c.name, s.site_id
FROM c LEFT JOIN sites s ON c.name = s.name_key
WHERE c.name IN (SELECT name FROM blocklist WHERE name IS NOT NULL)
