SELECT tipo_cliente, estado_origen, rango_mora_cliente, count(*) AS obligation_rows,
       count(*) FILTER (cumple_pago_minimo = 'CUMPLE TOTAL') AS cumple_total,
       count(*) FILTER (cumple_pago_minimo = 'CUMPLE PARCIAL') AS cumple_parcial,
       count(*) FILTER (cumple_pago_minimo = 'NO CUMPLE') AS no_cumple,
       avg(target_pago) AS paid_share,
       CAST(coalesce(sum(pago_minimo - total_pagos) FILTER (pago_minimo > total_pagos), 0) AS DOUBLE)
         AS shortfall
FROM {portfolio}
GROUP BY ALL
