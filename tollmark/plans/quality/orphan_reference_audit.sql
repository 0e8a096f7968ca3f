WITH checked(link, uses) AS (
    SELECT 'parking_stays.transaction_id',
           list((transaction_id, transaction_id IN (SELECT transaction_id FROM tag_transactions)))
    FROM parking_stays
    UNION ALL
    SELECT 'auth_requests.transaction_id',
           list((transaction_id, transaction_id IN (SELECT transaction_id FROM tag_transactions)))
    FROM auth_requests
    UNION ALL
    SELECT 'parking_stays.merchant_id', list((merchant_id, merchant_id IN (SELECT merchant_id FROM merchants)))
    FROM parking_stays
    UNION ALL
    SELECT 'tag_transactions.subscription_id',
           list((subscription_id, subscription_id IN (SELECT subscription_id FROM subscriptions)))
    FROM tag_transactions
    UNION ALL
    SELECT 'order_shipments.order_number', list((order_number, order_number IN (SELECT order_number FROM tag_orders)))
    FROM order_shipments
    UNION ALL
    SELECT 'activations.parent_subscription_id',
           list((parent_subscription_id, parent_subscription_id IN (SELECT subscription_id FROM activations)))
    FROM activations
    UNION ALL
    SELECT 'tag_orders.replaced_subscription_id',
           list((replaced_subscription_id, replaced_subscription_id IN (SELECT subscription_id FROM activations)))
    FROM tag_orders
    UNION ALL
    SELECT 'billing_history.root_subscription_id',
           list((root_subscription_id, root_subscription_id IN (SELECT subscription_id FROM activations)))
    FROM billing_history
), orphans AS (
    SELECT link, uses, [entry[1] FOR entry IN uses IF entry[1] IS NOT NULL AND NOT entry[2]] AS lost FROM checked
)
SELECT link, coalesce(len(uses), 0) AS row_count,
       coalesce(len([1 FOR entry IN uses IF entry[1] IS NULL]), 0) AS null_rows,
       coalesce(len(lost), 0) AS orphan_rows, coalesce(len(list_distinct(lost)), 0) AS orphan_values
FROM orphans
