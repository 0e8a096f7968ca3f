-- uses: replacement_tags
SELECT DISTINCT order_number, new_subscription_id, replaced_subscription_id, actual_replaced_subscription_id,
       CASE WHEN replaced_subscription_id IS NULL THEN 'undeclared'
            WHEN actual_replaced_subscription_id IS NULL THEN 'new_contract'
            ELSE 'other_parent' END AS finding
FROM replacement_tags
QUALIFY new_subscription_id IS NOT NULL AND replaced_subscription_id IS DISTINCT FROM actual_replaced_subscription_id
    AND coalesce(upper(nfc_code), '0') = first_value(coalesce(upper(nfc_code), '0')) OVER (
        PARTITION BY order_number ORDER BY actual_replaced_subscription_id DESC NULLS LAST, upper(nfc_code))
