SELECT subscription_id, parent_subscription_id, root_subscription_id, activated_at,
       if(cancelled_at < DATE '2024-08-21', cancelled_at, NULL) AS cancelled_at,
       plan, monthly_fee, document, customer_id, nfc_code, tag_id
FROM activations
WHERE is_individual = 1 AND activated_at < DATE '2024-08-21'
