SELECT merchant_id, date_trunc('hour', entered_at) AS hour_start, group_id,
       count(*) AS request_count, sum(amount) AS requested_amount
FROM (SELECT DISTINCT * FROM auth_requests) LEFT JOIN merchants USING (merchant_id)
WHERE merchant_id IS NOT NULL AND entered_at IS NOT NULL
GROUP BY ALL
