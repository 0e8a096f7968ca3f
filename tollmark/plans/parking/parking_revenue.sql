SELECT date_trunc('month', t.posted_at)::DATE AS month,
       count(DISTINCT t.transaction_id) AS transaction_count,
       sum(t.amount::DECIMAL(38, 2) + p.discount) AS gross_amount,
       count(DISTINCT t.subscription_id) AS subscription_count,
       m.group_name, m.trade_name, s.segment, s.detail
FROM tag_transactions t
JOIN parking_stays p USING (transaction_id)
JOIN merchants m USING (merchant_id)
JOIN subscriptions s USING (subscription_id)
JOIN activations USING (subscription_id)
WHERE t.posted_at >= DATE '2024-01-01' AND p.reference_date >= DATE '2024-01-01'
  AND upper(m.group_name) = 'QUORVALE' AND upper(s.segment) = 'INSURER' AND s.detail NOT ILIKE 'car%rental'
GROUP BY month, m.group_name, m.trade_name, s.segment, s.detail, t.amount::DECIMAL(38, 2) + p.discount
