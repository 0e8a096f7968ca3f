-- uses: parcel_tags
SELECT order_number, upper(p.nfc_code) AS nfc_code, min(delivered_at)::DATE AS delivery_date,
       (DATE '2024-08-21' - delivery_date)::INT AS days_waiting,
       CASE WHEN days_waiting <= 7 THEN 'week' WHEN days_waiting <= 30 THEN 'month'
            WHEN days_waiting <= 90 THEN 'quarter' ELSE 'older' END AS age_band
FROM parcel_tags p
WHERE order_number IS NOT NULL AND delivered_at < DATE '2024-08-21' AND p.nfc_code <> '0'
  AND NOT EXISTS (FROM activations a WHERE upper(a.nfc_code) = upper(p.nfc_code) AND activated_at < DATE '2024-08-21')
GROUP BY order_number, upper(p.nfc_code)
