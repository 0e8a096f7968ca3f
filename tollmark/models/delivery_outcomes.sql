WITH deliveries AS (
    SELECT order_number, min(origin_id) AS origin_id, min(ordered_at)::DATE AS ordered,
           min(delivered_at)::DATE AS delivered, (delivered - ordered)::INT AS actual_days
    FROM tag_orders JOIN order_shipments USING (order_number)
    GROUP BY order_number
)
SELECT order_number, origin_id, actual_days,
       coalesce(avg(actual_days) FILTER (delivered < DATE '2024-05-01') OVER (PARTITION BY origin_id),
                avg(actual_days) FILTER (delivered < DATE '2024-05-01') OVER ()) AS baseline
FROM deliveries
WHERE actual_days >= 0
QUALIFY ordered BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
