-- uses: activation_base, approved_orders
WITH roots AS (
    SELECT root_subscription_id,
           (SELECT list(campaign_code) FROM approved_orders o WHERE upper(o.nfc_code) = upper(a.nfc_code)) AS ordered,
           [campaign FOR campaign IN tag_campaigns IF campaign ILIKE '%Festival%'] AS handed_out
    FROM activations a
    WHERE is_individual = 1 AND activated_at < DATE '2024-08-21' AND parent_subscription_id IS NULL
)
SELECT DISTINCT subscription_id, root_subscription_id, customer_id, document,
       if(campaign ILIKE '%lifetime%', 'landing_page', 'migrated') AS origin
FROM activation_base
LEFT JOIN (SELECT root_subscription_id, unnest(coalesce(ordered, if(len(handed_out) > 0, handed_out, [NULL])))
               AS campaign
           FROM roots) USING (root_subscription_id)
