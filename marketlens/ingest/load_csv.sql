-- uses: judged_records
SELECT
    typed[1] AS order_id,
    typed[2] AS customer_id,
    typed[3] AS order_status,
    typed[4]::TIMESTAMP AS order_purchase_timestamp,
    typed[5]::TIMESTAMP AS order_approved_at,
    typed[6]::TIMESTAMP AS order_delivered_carrier_date,
    typed[7]::TIMESTAMP AS order_delivered_customer_date,
    typed[8]::TIMESTAMP AS order_estimated_delivery_date
FROM judged_records
WHERE table_name = 'marketplace_orders' AND fault IS NULL
