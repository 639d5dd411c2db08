WITH days AS (
  SELECT canal, CAST(fecha_pago AS DATE) AS payment_day, count(pagos) AS num_pagos,
         count(DISTINCT cuenta) AS accounts, coalesce(sum(pagos), 0) AS amount
  FROM {approved}
  WHERE fecha_pago IS NOT NULL
  GROUP BY ALL
)
SELECT d.canal, d.payment_day, d.num_pagos, d.accounts, CAST(d.amount AS DOUBLE) AS total_pagos,
       CAST(sum(e.amount) FILTER (e.payment_day >= date_trunc('month', d.payment_day)) AS DOUBLE)
         AS month_to_date,
       CAST(sum(e.amount) FILTER (e.payment_day >= d.payment_day - 6) AS DOUBLE) AS last_7_days
FROM days d JOIN days e ON e.canal IS NOT DISTINCT FROM d.canal AND e.payment_day <= d.payment_day
GROUP BY ALL
