SELECT feature, avg(value) AS feature_mean, coalesce(nullif(stddev_pop(value), 0), 1) AS feature_scale
FROM unnest(['saldo_capital_mes', 'pago_minimo', 'dias_mora', 'saldo_total_cliente']) features (feature)
LEFT JOIN (
  UNPIVOT (SELECT * FROM {portfolio} WHERE complete)
  ON saldo_capital_mes, pago_minimo, dias_mora, saldo_total_cliente INTO NAME feature VALUE value
) USING (feature)
GROUP BY feature
