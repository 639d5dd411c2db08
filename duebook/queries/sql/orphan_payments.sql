SELECT cuenta, {double:total_pagos} AS total_pagos, num_pagos, fecha_corte AS last_cut, identificacion
FROM {totals}
ANTI JOIN {cleaned:obligations} USING (cuenta)
LEFT JOIN (
  SELECT * FROM {cuts} QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY cuenta)
) USING (cuenta)
