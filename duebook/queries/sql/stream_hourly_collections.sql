SELECT date_trunc('hour', fecha_pago) AS hour_start, canal, count(*) AS notices,
       count(*) FILTER (estado_pago = 'APROBADO') AS approved,
       count(*) FILTER (estado_pago = 'RECHAZADO') AS rejected,
       CAST(coalesce(sum(pagos) FILTER (estado_pago = 'APROBADO'), 0) AS DOUBLE) AS approved_amount,
       count(*) FILTER (recibido_en > fecha_pago + INTERVAL 24 HOUR) AS late_notices
FROM {notices}
WHERE fecha_pago IS NOT NULL
GROUP BY ALL
