SELECT tag_id, subscription_id, activated_at, nfc_code,
       count(DISTINCT subscription_id) OVER (PARTITION BY tag_id) AS subscription_count
FROM activations
WHERE activated_at < DATE '2024-08-21'
QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY activated_at DESC, subscription_id, nfc_code) = 1
