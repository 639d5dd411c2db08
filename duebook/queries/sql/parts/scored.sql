SELECT *, 1 / (1 + exp(-score)) AS probability, CAST(points > 0 AS INT) AS prediction
FROM (
  SELECT *,
         120000000000 - 500000000 * dias_mora - 3000 * saldo_capital_mes - 20000 * pago_minimo
           - saldo_total_cliente AS points,
         {double:points} / 1e11 AS score
  FROM {portfolio}
)
