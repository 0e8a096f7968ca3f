WITH ledger AS (SELECT DISTINCT * FROM tag_transactions), named AS (
    SELECT r.*,
           (SELECT charge_id FROM refund_notes n WHERE n.transaction_id = r.transaction_id AND charge_id IS NOT NULL
            ORDER BY noted_at DESC NULLS LAST, charge_id LIMIT 1) AS declared,
           (SELECT transaction_id FROM ledger c
            WHERE c.subscription_id = r.subscription_id AND c.amount = -r.amount AND c.posted_at <= r.posted_at
            ORDER BY c.posted_at DESC, c.transaction_id DESC LIMIT 1) AS inferred
    FROM ledger r WHERE amount < 0
), paired AS (
    SELECT r.* EXCLUDE (declared, inferred), coalesce(declared, inferred) AS charge_id,
           CASE WHEN declared IS NOT NULL THEN 'declared' WHEN inferred IS NOT NULL THEN 'inferred' END AS basis,
           c.amount AS charge_amount,
           CASE WHEN c.amount IS NULL THEN 'no_charge'
                WHEN (c.subscription_id = r.subscription_id) IS NOT TRUE THEN 'other_subscription'
                WHEN (c.posted_at <= r.posted_at) IS NOT TRUE THEN 'not_earlier' END AS fault
    FROM named r LEFT JOIN ledger c ON c.transaction_id = coalesce(declared, inferred) AND c.amount > 0
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(sum(-amount) OVER (PARTITION BY charge_id, fault ORDER BY posted_at, transaction_id)
                          > charge_amount, 'exceeds_charge', 'matched')) AS status
FROM paired
