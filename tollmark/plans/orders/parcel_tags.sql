SELECT * EXCLUDE (nfc_codes), unnest(if(len(nfc_codes) > 0, nfc_codes, [NULL])) AS nfc_code FROM order_shipments
