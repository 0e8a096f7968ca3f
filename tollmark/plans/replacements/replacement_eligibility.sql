-- uses: activation_base, replacement_orders, subscription_origin, card_at_order
WITH facts AS (
    SELECT order_number, order_date, channel, is_free, replaced_subscription_id, new_subscription_id,
           a.activated_at::DATE AS activation_date, s.origin, s.root_subscription_id, card_bin,
           if(card_bin IN (SELECT value FROM offer_criteria WHERE offer_id = 315 AND kind = 'Bin'),
              'added', 'removed') AS offer
    FROM replacement_orders
    LEFT JOIN subscription_origin s ON s.subscription_id = replaced_subscription_id
    LEFT JOIN activation_base a ON a.subscription_id = new_subscription_id
    LEFT JOIN card_at_order USING (order_number)
), assessed AS (
    SELECT *, CASE WHEN contains(channel, 'Support') THEN 'support'
                   WHEN is_free = 0 THEN 'customer_paid'
                   WHEN replaced_subscription_id IS NULL THEN 'no_replaced_subscription'
                   WHEN offer = 'removed' THEN 'invalid_card'
                   ELSE 'OK' END AS reason
    FROM facts
)
SELECT DISTINCT * EXCLUDE (reason), (reason = 'OK')::INT AS is_billable, reason FROM assessed
