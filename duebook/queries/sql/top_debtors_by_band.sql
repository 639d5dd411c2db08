SELECT rango_mora_cliente,
       CAST(row_number() OVER (
         PARTITION BY rango_mora_cliente ORDER BY c.saldo_total_cliente DESC, identificacion
       ) AS INT) AS band_rank,
       identificacion, {double:saldo_total_cliente} AS saldo_total_cliente, num_productos, telefono
FROM {customers} c LEFT JOIN {numbers_to_call} USING (identificacion)
QUALIFY band_rank <= 100
