WITH lags AS (
    SELECT group_id, date_trunc('month', entered_at)::DATE AS entry_month,
           count(*) AS stay_count,
           count(*) FILTER (date_diff('month', entered_at, posted_at) > 0) AS later_month_count,
           list_sort(list((posted_at::DATE - entered_at::DATE)::INT)) AS days
    FROM (SELECT DISTINCT transaction_id, merchant_id, entered_at FROM parking_stays)
    JOIN (SELECT DISTINCT * FROM tag_transactions) USING (transaction_id)
    JOIN merchants USING (merchant_id)
    WHERE entered_at IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (days), days[(stay_count * 50 + 99) // 100] AS median_days,
       days[(stay_count * 95 + 99) // 100] AS p95_days, days[-1] AS max_days
FROM lags
