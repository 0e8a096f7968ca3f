-- uses: parcel_tags
WITH entries AS (
    SELECT order_number, shipment_id, nfc_code, coalesce(upper(nfc_code), '0') AS code
    FROM parcel_tags WHERE order_number IS NOT NULL
), matched AS (
    SELECT *, (SELECT max(subscription_id) FROM activations a WHERE upper(a.nfc_code) = code) AS subscription_id
    FROM entries
)
SELECT DISTINCT order_number, shipment_id, nfc_code, subscription_id
FROM matched
QUALIFY rank() OVER (PARTITION BY order_number ORDER BY subscription_id DESC NULLS LAST, code) = 1
