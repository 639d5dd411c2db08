SELECT *, {band:max_dias_mora} AS rango_mora_cliente
FROM (
  SELECT identificacion, count(*) AS obligation_rows,
         count(DISTINCT obligacion) + max(CAST(obligacion IS NULL AS INT)) AS num_productos,
         if(num_productos = 1, 'MONOPRODUCTO', 'MULTIPRODUCTO') AS tipo_cliente,
         coalesce(sum(saldo_capital_mes), 0) AS saldo_total_cliente, max(dias_mora) AS max_dias_mora
  FROM {cleaned:obligations}
  WHERE identificacion IS NOT NULL
  GROUP BY identificacion
)
