WITH RECURSIVE states AS (
  SELECT unnest(['AL DIA', 'MENOS 30', 'MENOS 60', 'MENOS 90', 'MENOS 120', 'MENOS 180',
                 'MENOS 360', 'MENOS 540', 'MAS DE 540', 'EXIT']) AS state
), pooled AS (
  SELECT from_band, to_band, count(*) AS accounts FROM {moves} GROUP BY ALL
), chances AS MATERIALIZED (
  SELECT a.state AS source, b.state AS target,
         coalesce(coalesce(accounts, 0) / sum(accounts) OVER (PARTITION BY a.state),
                  CAST(a.state = b.state AS INT)) AS chance
  FROM (states a JOIN states b ON true)
  LEFT JOIN pooled ON from_band = a.state AND to_band = b.state
), projection AS (
  SELECT 0 AS months_ahead, state, CAST(count(cuenta) AS DOUBLE) AS expected_accounts
  FROM states
  LEFT JOIN (SELECT * FROM {cuts} QUALIFY fecha_corte = max(fecha_corte) OVER ())
    ON rango_dias_mora = state
  GROUP BY state
  UNION ALL
  SELECT months_ahead + 1, target, sum(expected_accounts * chance)
  FROM projection JOIN chances ON source = state
  WHERE months_ahead < 12
  GROUP BY months_ahead, target
)
SELECT * FROM projection
