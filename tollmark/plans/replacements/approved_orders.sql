SELECT order_number, ordered_at::DATE AS order_date,
       if(regexp_matches(campaign_code, 'BankOfferLifetime|financing'), campaign_code, 'migrated') AS campaign_code,
       ltrim(coalesce(document, translate(sale.document, '.-', '')), '0') AS document,
       (amount_cents * 0.01)::DECIMAL(38, 2) AS order_amount, replaced_subscription_id,
       if(sale.tag_price > 0, 0, 1) AS is_free, unnest(if(len(web_tags) > 0, web_tags, [NULL])) AS nfc_code,
       channel, replacement_fee, if(sale IS NULL, NULL, if(sale.is_replacement, 1, 0)) AS is_replacement, origin_id
FROM tag_orders o
LEFT JOIN (SELECT DISTINCT order_number, integration_id, origin_id FROM order_shipments WHERE origin_id IN (5, 18))
    USING (order_number)
WHERE status = 6 AND ordered_at < DATE '2024-08-21' AND o.campaign_code ILIKE '%BankOfferLi%'
