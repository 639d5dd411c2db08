SELECT coalesce(f.product_family, 'ALL') AS product_family,
       coalesce(p.rango_dias_mora, 'ALL') AS rango_dias_mora, count(*) AS obligation_rows,
       count(*) FILTER (num_pagos > 0) AS paid_rows, count(DISTINCT identificacion) AS customers,
       CAST(coalesce(sum(saldo_capital_mes), 0) AS DOUBLE) AS saldo_capital,
       CAST(coalesce(sum(p.total_pagos), 0) AS DOUBLE) AS total_pagos,
       CAST(sum(p.total_pagos) AS DOUBLE) / nullif(saldo_capital, 0) AS recovery_rate
FROM {portfolio} p JOIN {families} f USING (row_id)
GROUP BY CUBE (f.product_family, p.rango_dias_mora)
