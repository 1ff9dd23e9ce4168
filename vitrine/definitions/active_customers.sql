SELECT customer_id, customer_unique_id, customer_state, ultima_compra,
       int(unix_date(:snapshot_date) - floor(unix_seconds(ultima_compra) / 86400)) AS dias_desde_ultima_compra,
       true AS ativo, :snapshot_date AS data_referencia
FROM IDENTIFIER(:customers)
JOIN (
    SELECT customer_id, max(order_purchase_timestamp) AS ultima_compra
    FROM IDENTIFIER(:orders)
    WHERE order_purchase_timestamp >= timestamp_seconds((unix_date(:snapshot_date) - :window_days) * 86400L)
    GROUP BY ALL
) USING (customer_id)
