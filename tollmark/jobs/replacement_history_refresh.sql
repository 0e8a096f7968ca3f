-- uses: replacement_billing
SELECT * FROM replacement_history WHERE (year = 2024 AND month = 8) IS NOT TRUE
UNION ALL
SELECT DISTINCT order_number, order_date, year, month, root_subscription_id, outcome FROM replacement_billing
