SELECT * REPLACE (
         {double:saldo_capital_mes} AS saldo_capital_mes, {double:pago_minimo} AS pago_minimo,
         {double:dias_mora} AS dias_mora
       )
FROM {cuts}
