WITH spans AS (
    SELECT upper(nfc_code) AS nfc_code, subscription_id, activated_at AS began,
           least(cancelled_at, TIMESTAMP '2024-08-21') AS ended
    FROM activations WHERE activated_at < ended
)
SELECT a.nfc_code, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       min(greatest(a.began, b.began)) AS overlap_start, max(least(a.ended, b.ended)) AS overlap_end
FROM spans a JOIN spans b ON a.nfc_code = b.nfc_code AND a.subscription_id < b.subscription_id
WHERE a.began < b.ended AND b.began < a.ended
GROUP BY ALL
