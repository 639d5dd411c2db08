SELECT line_id, delivery_id, {field:identificacion} AS identificacion,
       {field:obligacion} AS obligacion, {field:saldo_capital_mes} AS saldo_capital_mes,
       {field:pago_minimo} AS pago_minimo, {field:dias_mora} AS dias_mora,
       {field:estado_cliente} AS estado_cliente, {field:producto} AS producto,
       {field:observacion} AS observacion
FROM {data_lines}
WHERE file_kind = 'obligations' AND reason IS NULL
