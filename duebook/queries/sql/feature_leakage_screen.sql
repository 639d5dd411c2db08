WITH cells AS (
  UNPIVOT (
    SELECT target_pago AS label, saldo_capital_mes, pago_minimo, dias_mora, saldo_total_cliente,
           total_pagos, num_pagos
    FROM {portfolio}
  ) ON COLUMNS(* EXCLUDE (label))
), moments AS (
  SELECT name, count(*) AS rows_used, avg(value) FILTER (label = 1) AS mean_paid,
         avg(value) FILTER (label = 0) AS mean_unpaid,
         CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) > 1
              THEN corr(value, label) END AS correlation
  FROM cells
  GROUP BY name
)
SELECT name AS feature, coalesce(rows_used, 0) AS rows_used, mean_paid, mean_unpaid, correlation, auc
FROM unnest(['saldo_capital_mes', 'pago_minimo', 'dias_mora', 'saldo_total_cliente', 'total_pagos',
             'num_pagos']) features (name)
LEFT JOIN moments USING (name)
LEFT JOIN {areas:cells} USING (name)
