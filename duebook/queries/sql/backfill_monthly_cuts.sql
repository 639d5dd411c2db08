WITH lines AS {cleaned:obligation_history},
totals AS (
  SELECT cuenta, date_trunc('month', fecha_pago) AS month, sum(pagos) AS amount, count(pagos) AS n
  FROM {approved}
  GROUP BY ALL
), customers AS (
  SELECT fecha_corte, identificacion,
         count(DISTINCT obligacion) + max(CAST(obligacion IS NULL AS INT)) AS products,
         coalesce(sum(saldo_capital_mes), 0) AS balance, max(dias_mora) AS worst
  FROM lines
  GROUP BY ALL
), contacts AS (
  SELECT fecha_corte, identificacion,
         string_agg(telefono_limpio, ',' ORDER BY telefono_limpio)
           FILTER (tipo_telefono = 'CELULAR') AS celulares,
         string_agg(telefono_limpio, ',' ORDER BY telefono_limpio)
           FILTER (tipo_telefono = 'FIJO') AS fijos
  FROM customers JOIN {valid_phones} USING (identificacion)
  WHERE CAST(recibido_en AS DATE) <= fecha_corte
  GROUP BY ALL
)
SELECT row_id, fecha_corte, identificacion, obligacion,
       {double:saldo_capital_mes} AS saldo_capital_mes, {double:pago_minimo} AS pago_minimo,
       {double:dias_mora} AS dias_mora, coalesce({double:amount}, 0) AS total_pagos,
       coalesce(n, 0) AS num_pagos, celulares, fijos,
       if(products = 1, 'MONOPRODUCTO', 'MULTIPRODUCTO') AS tipo_cliente, estado_origen,
       {double:balance} AS saldo_total_cliente, rango_dias_mora, {band:worst} AS rango_mora_cliente,
       {compliance:amount} AS cumple_pago_minimo
FROM lines l
LEFT JOIN customers USING (fecha_corte, identificacion)
LEFT JOIN contacts USING (fecha_corte, identificacion)
LEFT JOIN totals t ON t.cuenta = l.cuenta AND t.month = date_trunc('month', l.fecha_corte)
