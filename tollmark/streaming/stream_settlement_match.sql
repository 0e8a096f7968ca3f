SELECT r.transaction_id, min(entered_at) AS requested_at, posted_at, t.amount AS settled_amount,
       CASE WHEN posted_at IS NULL THEN 'open' WHEN posted_at < requested_at THEN 'posted_early'
            WHEN posted_at <= requested_at + INTERVAL 72 HOURS THEN 'on_time' ELSE 'late' END AS status
FROM auth_requests r LEFT JOIN tag_transactions t ON t.transaction_id = r.transaction_id AND posted_at IS NOT NULL
WHERE r.transaction_id IS NOT NULL AND entered_at IS NOT NULL
GROUP BY r.transaction_id, posted_at, t.amount
