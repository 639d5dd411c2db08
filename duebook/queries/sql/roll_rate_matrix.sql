SELECT fecha_corte, from_band, to_band, count(*) AS accounts,
       CAST(coalesce(sum(saldo_capital_mes), 0) AS DOUBLE) AS saldo_capital,
       count(*) / sum(count(*)) OVER (PARTITION BY fecha_corte, from_band) AS roll_rate
FROM {moves}
GROUP BY fecha_corte, from_band, to_band
