WITH tags AS (
    SELECT DISTINCT order_number, ordered_at::DATE AS order_date, upper(unnest(web_tags)) AS nfc_code
    FROM tag_orders WHERE ordered_at IS NOT NULL
)
SELECT t.*, subscription_id, parent_subscription_id, activated_at
FROM tags t LEFT JOIN activations a ON upper(a.nfc_code) = t.nfc_code AND activated_at >= order_date
WHERE t.nfc_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_number, order_date, t.nfc_code
    ORDER BY subscription_id, activated_at, parent_subscription_id) = 1
