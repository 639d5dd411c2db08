WITH lines AS (
  SELECT *,
         CASE WHEN identificacion IS NOT NULL THEN
           coalesce(sum(saldo_capital_mes) OVER (PARTITION BY fecha_corte, identificacion), 0)
         END AS balance,
         120000000000 - 500000000 * dias_mora - 3000 * saldo_capital_mes - 20000 * pago_minimo
           - balance AS points
  FROM {cleaned:obligation_history}
)
SELECT row_id, fecha_corte, identificacion, {double:balance} AS saldo_total_cliente,
       1 / (1 + exp(-{double:points} / 1e11)) AS probability, CAST(points > 0 AS INT) AS prediction
FROM lines
