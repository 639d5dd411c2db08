SELECT CAST(date_trunc('month', fecha_pago) AS DATE) AS payment_month,
       coalesce(c.rango_dias_mora, 'UNKNOWN') AS rango_dias_mora, count(*) AS num_pagos,
       CAST(sum(pagos) AS DOUBLE) AS total_pagos, count(DISTINCT p.cuenta) AS accounts
FROM {approved} p
ASOF LEFT JOIN {cuts} c ON c.cuenta = p.cuenta AND CAST(fecha_pago AS DATE) > c.fecha_corte
WHERE pagos IS NOT NULL AND fecha_pago IS NOT NULL
GROUP BY 1, 2
