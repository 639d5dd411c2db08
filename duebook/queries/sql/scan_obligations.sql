SELECT * REPLACE (
         CAST({number:saldo_capital_mes} AS DOUBLE) AS saldo_capital_mes,
         CAST({number:pago_minimo} AS DOUBLE) AS pago_minimo,
         CAST({number:dias_mora} AS DOUBLE) AS dias_mora
       )
FROM {delivered_obligations}
