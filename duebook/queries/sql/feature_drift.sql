WITH cells AS (
  SELECT fecha_corte, feature, value
  FROM {cuts} UNPIVOT INCLUDE NULLS (value FOR feature IN (saldo_capital_mes, pago_minimo, dias_mora))
), base AS (
  SELECT feature, list(value ORDER BY value) AS sorted
  FROM cells
  WHERE fecha_corte = (SELECT min(fecha_corte) FROM cells) AND value IS NOT NULL
  GROUP BY feature
), binned AS (
  SELECT fecha_corte, feature,
         list(if(value IS NULL, 10, coalesce(len([e FOR e IN edges IF e < value]), 0))) AS bins
  FROM cells
  LEFT JOIN (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM base
  ) USING (feature)
  GROUP BY fecha_corte, feature
), shares AS (
  SELECT fecha_corte, feature, bin, len(bins) AS accounts, len([b FOR b IN bins IF b = bin]) AS n,
         (n + 0.5e0) / (accounts + 5.5e0) AS share,
         first(share) OVER (PARTITION BY feature, bin ORDER BY fecha_corte) AS base_share
  FROM binned, range(11) all_bins (bin)
)
SELECT fecha_corte, feature, accounts, max(n) FILTER (bin = 10) AS null_values,
       sum((share - base_share) * ln(share / base_share)) AS psi
FROM shares
GROUP BY ALL
