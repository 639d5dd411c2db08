SELECT cuenta, fecha_corte, row_id, identificacion, saldo_capital_mes, pago_minimo, dias_mora,
       rango_dias_mora
FROM {cleaned:obligation_history}
WHERE cuenta IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY cuenta, fecha_corte)
