SELECT cuenta, count(*) AS obligation_rows, count(DISTINCT obligacion) AS distinct_obligations,
       count(DISTINCT identificacion) AS distinct_customers,
       CASE WHEN distinct_customers > 1 THEN 'SEVERAL_CUSTOMERS'
            WHEN distinct_obligations > 1 THEN 'SEVERAL_OBLIGATIONS'
            ELSE 'REPEATED' END AS collision_kind,
       CAST(coalesce(sum(saldo_capital_mes), 0) AS DOUBLE) AS saldo_capital,
       CAST(sum(total_pagos) - max(total_pagos) AS DOUBLE) AS overcredited
FROM {portfolio}
WHERE cuenta IS NOT NULL
GROUP BY cuenta
HAVING count(*) > 1
