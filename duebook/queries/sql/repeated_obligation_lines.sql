SELECT min(row_id) AS first_row_id, identificacion, obligacion, count(*) AS copies,
       CAST(coalesce(sum(saldo_capital_mes) - saldo_capital_mes, 0) AS DOUBLE) AS overstated_balance
FROM {cleaned:obligations}
WHERE obligacion IS NOT NULL
GROUP BY identificacion, obligacion, saldo_capital_mes, pago_minimo, dias_mora
HAVING copies > 1
