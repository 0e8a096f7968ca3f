-- uses: activation_base, replacement_fees
SELECT DISTINCT 2024 AS year, 8 AS month, card_bin, replaced.tag_id AS old_tag_id, order_date,
       started.tag_id AS new_tag_id, started.activated_at::DATE AS activation_date, origin, f.root_subscription_id,
       order_number, sponsor_fee, is_free, outcome, TIMESTAMP '2024-08-21 06:00:00' AS processed_at
FROM replacement_fees f
LEFT JOIN activation_base replaced ON replaced.subscription_id = replaced_subscription_id
LEFT JOIN activation_base started ON started.subscription_id = new_subscription_id
