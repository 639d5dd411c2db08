SELECT t.cuenta, {double:total_pagos} AS total_pagos, num_pagos,
       CAST(coalesce(sum(w.pagos), 0) AS DOUBLE) AS settled_total, count(w.pagos) AS settled_count,
       CAST(t.total_pagos - coalesce(sum(w.pagos), 0) AS DOUBLE) AS overstated
FROM {totals} t
LEFT JOIN (SELECT * FROM {winners} WHERE estado_pago = 'APROBADO') w ON w.cuenta = t.cuenta
GROUP BY t.cuenta, t.total_pagos, num_pagos
