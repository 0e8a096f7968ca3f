WITH represented AS (
    SELECT *, activated_at::DATE AS day FROM activations
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY activated_at, parent_subscription_id, tag_id) = 1
)
SELECT n.subscription_id AS new_subscription_id, n.tag_id AS new_tag_id, n.day AS new_activation_date,
       n.parent_subscription_id AS old_subscription_id, o.tag_id AS old_tag_id, o.day AS old_activation_date,
       (n.day - o.day)::INT AS days_in_service
FROM represented n LEFT JOIN represented o ON o.subscription_id = n.parent_subscription_id
WHERE n.parent_subscription_id IS NOT NULL
