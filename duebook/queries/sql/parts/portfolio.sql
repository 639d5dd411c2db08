SELECT *, {compliance:total_pagos} AS cumple_pago_minimo, CAST(num_pagos > 0 AS INT) AS target_pago,
       saldo_capital_mes + pago_minimo + dias_mora + saldo_total_cliente IS NOT NULL AS complete
FROM (
  SELECT o.*, coalesce(t.total_pagos, 0) AS total_pagos, coalesce(t.num_pagos, 0) AS num_pagos,
         coalesce(c.tipo_cliente, 'MULTIPRODUCTO') AS tipo_cliente, c.saldo_total_cliente,
         coalesce(c.rango_mora_cliente, 'MAS DE 540') AS rango_mora_cliente
  FROM {cleaned:obligations} o
  LEFT JOIN {totals} t USING (cuenta)
  LEFT JOIN {customers} c USING (identificacion)
)
