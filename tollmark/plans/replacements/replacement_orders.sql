-- uses: replacement_tags
SELECT DISTINCT * FROM replacement_tags
QUALIFY coalesce(upper(nfc_code), '0') = first_value(coalesce(upper(nfc_code), '0')) OVER (
    PARTITION BY order_number ORDER BY actual_replaced_subscription_id DESC NULLS FIRST, upper(nfc_code))
