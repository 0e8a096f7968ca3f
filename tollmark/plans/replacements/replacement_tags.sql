-- uses: activation_base, approved_orders
SELECT o.*, started.parent_subscription_id AS actual_replaced_subscription_id,
       started.subscription_id AS new_subscription_id
FROM approved_orders o
LEFT JOIN LATERAL (
    SELECT subscription_id, parent_subscription_id FROM activation_base a
    WHERE upper(a.nfc_code) = upper(o.nfc_code) AND a.activated_at >= o.order_date
    ORDER BY ALL LIMIT 1) started ON true
WHERE order_date >= DATE '2024-08-01' AND campaign_code <> 'migrated' AND is_replacement = 1
  AND origin_id IS NOT NULL AND channel NOT ILIKE '%Reseller%'
