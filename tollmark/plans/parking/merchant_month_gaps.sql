WITH covered AS (
    SELECT DISTINCT merchant_id, group_id, date_trunc('month', entered_at) AS month
    FROM parking_stays JOIN tag_transactions USING (transaction_id) JOIN merchants USING (merchant_id)
    WHERE entered_at < DATE '2024-08-01'
), missing AS (
    SELECT merchant_id, group_id,
           unnest(generate_series(min(month), TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS month
    FROM covered GROUP BY merchant_id, group_id
    EXCEPT
    SELECT * FROM covered
), runs AS (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY merchant_id ORDER BY month) AS run
    FROM missing
)
SELECT merchant_id, min(month)::DATE AS first_month, max(month)::DATE AS last_month, count(*)::INT AS months,
       group_id, max(month) = DATE '2024-07-01' AS is_open
FROM runs
GROUP BY merchant_id, group_id, run
