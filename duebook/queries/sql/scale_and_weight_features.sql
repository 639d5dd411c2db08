SELECT row_id, target_pago, {standardised:saldo_capital_mes} AS z_saldo_capital_mes,
       {standardised:pago_minimo} AS z_pago_minimo, {standardised:dias_mora} AS z_dias_mora,
       {standardised:saldo_total_cliente} AS z_saldo_total_cliente,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY target_pago)) AS weight
FROM {portfolio}
WHERE complete
