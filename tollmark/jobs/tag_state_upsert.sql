SELECT tag_id, min(reference_date) OVER (PARTITION BY tag_id) AS first_seen, reference_date AS last_seen,
       subscription_id, plan, tag_status, is_billable
FROM billing_history
WHERE tag_id IS NOT NULL AND reference_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tag_id
    ORDER BY reference_date DESC, order_date DESC NULLS FIRST, subscription_id, plan, tag_status, is_billable) = 1
