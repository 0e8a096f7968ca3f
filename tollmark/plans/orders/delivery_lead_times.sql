WITH pairs AS (
    SELECT origin_id, min(ordered_at)::DATE AS ordered, (min(delivered_at)::DATE - ordered)::INT AS days
    FROM order_shipments JOIN tag_orders USING (order_number)
    GROUP BY order_number, origin_id
)
SELECT origin_id, date_trunc('month', ordered)::DATE AS order_month, count(*) AS deliveries, avg(days) AS mean_days,
       list_sort(list(days))[(count(*) * 50 + 99) // 100] AS median_days,
       list_sort(list(days))[(count(*) * 90 + 99) // 100] AS p90_days, max(days) AS max_days
FROM pairs
WHERE days >= 0
GROUP BY origin_id, order_month
