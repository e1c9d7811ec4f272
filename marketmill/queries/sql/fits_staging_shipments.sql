-- Whether a row fits the staging table of shipments.
coalesce(strlen(shipment_id), 0) <= 36
AND coalesce(strlen(transaction_id), 0) <= 36
AND coalesce(strlen(courier), 0) <= 50
AND coalesce(strlen(origin_province), 0) <= 100
AND coalesce(strlen(dest_province), 0) <= 100
AND coalesce(strlen(status), 0) <= 20
