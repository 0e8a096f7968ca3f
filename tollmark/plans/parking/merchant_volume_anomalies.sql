WITH counts AS (
    SELECT merchant_id, entered_at::DATE AS day, count(DISTINCT transaction_id) AS stays
    FROM parking_stays WHERE merchant_id IS NOT NULL AND entered_at IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT merchant_id, unnest(generate_series(min(day), DATE '2024-08-20', INTERVAL 1 DAY))::DATE AS day
    FROM counts GROUP BY merchant_id
), baselines AS (
    SELECT merchant_id, day, coalesce(stays, 0) AS stay_count, count(*) OVER before AS known,
           sum(coalesce(stays, 0)) OVER before AS total, sum(coalesce(stays * stays, 0)) OVER before AS squares,
           stddev_pop(coalesce(stays, 0)) OVER before AS baseline_sd
    FROM calendar LEFT JOIN counts USING (merchant_id, day)
    WINDOW before AS (PARTITION BY merchant_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT merchant_id, day, stay_count, total / 28 AS baseline_mean, baseline_sd,
       CASE WHEN 28 * stay_count > total THEN 'high' ELSE 'low' END AS direction
FROM baselines
WHERE known = 28 AND 28 * squares > total * total AND abs(28 * stay_count - total) >= 2 * 28
  AND (28 * stay_count - total) * (28 * stay_count - total) > 9 * (28 * squares - total * total)
