WITH leads AS (
  SELECT *, sum(pago_minimo - total_pagos) OVER (PARTITION BY identificacion) AS shortfall
  FROM {scored}
  WHERE dias_mora > 0 AND pago_minimo > 0 AND cumple_pago_minimo = 'NO CUMPLE' AND complete
  QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY points DESC, row_id) = 1
)
SELECT identificacion, row_number() OVER (ORDER BY points DESC, identificacion) AS call_rank, row_id,
       obligacion, probability, {double:shortfall} AS shortfall, telefono
FROM leads JOIN {numbers_to_call} USING (identificacion)
