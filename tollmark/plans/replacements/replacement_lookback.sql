WITH paid AS (SELECT * FROM replacement_history WHERE outcome = 'OK')
SELECT p.order_number, p.order_date, p.root_subscription_id,
       max(e.order_number) AS prior_order_number, count(DISTINCT e.order_number) AS prior_orders
FROM paid p
LEFT JOIN paid e ON e.root_subscription_id = p.root_subscription_id AND e.order_number < p.order_number
    AND e.order_date >= p.order_date - INTERVAL 12 MONTHS
GROUP BY ALL
