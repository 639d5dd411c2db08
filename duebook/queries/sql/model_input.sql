SELECT row_id, {double:saldo_capital_mes} AS saldo_capital_mes, {double:pago_minimo} AS pago_minimo,
       {double:dias_mora} AS dias_mora, {double:saldo_total_cliente} AS saldo_total_cliente,
       target_pago, complete
FROM {portfolio}
