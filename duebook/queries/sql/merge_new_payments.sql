WITH earlier AS (
  SELECT cuenta, sum(pagos) AS amount, count(pagos) AS n
  FROM {approved}
  WHERE recibido_en < TIMESTAMP '2025-06-01 00:00:00'
  GROUP BY cuenta
)
SELECT row_id, coalesce({double:amount}, 0) AS previous_total_pagos,
       {compliance:amount} AS previous_compliance, num_pagos - coalesce(n, 0) AS new_payments,
       {double:total_pagos} AS total_pagos, num_pagos, cumple_pago_minimo
FROM {portfolio} LEFT JOIN earlier USING (cuenta)
