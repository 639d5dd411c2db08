SELECT {key:cuenta} AS cuenta, coalesce(sum({number:pagos}), 0) AS total_pagos,
       count({number:pagos}) AS num_pagos
FROM payments
WHERE estado_pago = 'APROBADO' AND {text:cuenta} IS NOT NULL
GROUP BY 1
