SELECT DISTINCT contract.document AS document, subscription_id
FROM (SELECT subscription_id, unnest(partner_contracts) AS contract FROM subscriptions)
WHERE contract.partner_id = 1
