SELECT row_id, tipo_cliente, estado_origen, {double:saldo_total_cliente} AS saldo_total_cliente,
       rango_dias_mora, rango_mora_cliente, cumple_pago_minimo
FROM {portfolio}
