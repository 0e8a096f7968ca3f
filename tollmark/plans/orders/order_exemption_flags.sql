SELECT DISTINCT order_number,
       CASE payment_method_id WHEN 4 THEN 'credit' WHEN 7 THEN 'debit' ELSE 'other' END AS payment_method,
       (amount_cents * 0.01)::DECIMAL(38, 2) AS order_amount,
       replaced_subscription_id IS NOT NULL OR sale.is_replacement IS TRUE AS is_replacement,
       if(is_replacement, (amount_cents = 0 AND coalesce(sale.total_amount, 0) = 0) IS TRUE, NULL) AS is_exempt
FROM tag_orders
