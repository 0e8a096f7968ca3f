-- uses: billable_tags, order_funnel
SELECT 'staff/20240820_active_inactive' AS prefix, count(*) AS exported_rows, 1::BIGINT AS log_rows,
       'billable_tags' AS label, TIMESTAMP '2024-08-21 06:00:00' AS exported_at
FROM billable_tags
UNION ALL
SELECT 'orders/20240820_order_funnel', count(*), 1, 'order_funnel', TIMESTAMP '2024-08-21 06:00:00' FROM order_funnel
UNION ALL
SELECT 'orders/tmp/20240820_order_tags-', count(*), 0, NULL, NULL FROM order_funnel
