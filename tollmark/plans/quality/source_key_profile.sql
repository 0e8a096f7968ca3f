WITH keyed(table_name, key, content) AS (
    SELECT 'tag_transactions', transaction_id::VARCHAR, to_json(t) FROM tag_transactions t
    UNION ALL SELECT 'parking_stays', transaction_id::VARCHAR, to_json(t) FROM parking_stays t
    UNION ALL SELECT 'auth_requests', transaction_id::VARCHAR, to_json(t) FROM auth_requests t
    UNION ALL SELECT 'activations', subscription_id::VARCHAR, to_json(t) FROM activations t
    UNION ALL SELECT 'tag_orders', order_number::VARCHAR, to_json(t) FROM tag_orders t
    UNION ALL SELECT 'billing_history', year || '/' || month || '/' || tag_id, to_json(t) FROM billing_history t
    UNION ALL SELECT 'replacement_history', year || '/' || month || '/' || order_number, to_json(t)
              FROM replacement_history t
), per_key AS (
    SELECT table_name, key, count(*) AS size, count(DISTINCT content) AS variants FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(size) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows, count(key) AS distinct_keys,
       count(key) FILTER (size > 1) AS repeated_keys, count(key) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(size) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT unnest(['tag_transactions', 'parking_stays', 'auth_requests', 'activations', 'tag_orders',
                     'billing_history', 'replacement_history']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
