WITH months AS (
  SELECT cuenta, date_trunc('month', fecha_pago) AS month, sum(pagos) AS amount
  FROM {approved}
  GROUP BY ALL
)
SELECT fecha_corte, estado_origen, count(*) AS obligation_rows, count(amount) AS paid_rows,
       count(*) FILTER ({compliance:amount} <> 'NO CUMPLE') AS met_rows,
       met_rows / obligation_rows AS met_rate
FROM {cleaned:obligation_history} h
LEFT JOIN months m ON m.cuenta = h.cuenta AND date_diff('month', fecha_corte, m.month) = 1
WHERE pago_minimo > 0
GROUP BY fecha_corte, estado_origen
