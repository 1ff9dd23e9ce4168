SELECT customer_state, count(*) AS total_clientes, :snapshot_date AS data_referencia
FROM IDENTIFIER(:customers)
GROUP BY ALL
