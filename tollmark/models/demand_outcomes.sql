WITH counts AS (
    SELECT merchant_id, entered_at::DATE AS entered, count(DISTINCT transaction_id) AS stays
    FROM parking_stays WHERE merchant_id IS NOT NULL GROUP BY ALL
)
SELECT merchant_id, day, coalesce(max(stays) FILTER (entered = day), 0) AS actual_stays,
       coalesce(sum(stays) FILTER (entered BETWEEN DATE '2024-07-04' AND DATE '2024-07-31'
                                   AND weekday(entered) = weekday(day)), 0) / 4 AS baseline
FROM (SELECT *, DATE '2024-08-01' + unnest(range(14))::INT AS day FROM counts)
GROUP BY merchant_id, day
HAVING min(entered) < DATE '2024-08-01'
