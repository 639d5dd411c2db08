WITH known AS (
  SELECT c.cuenta, fecha_corte, fecha_corte - CAST(fecha_pago AS DATE) AS age, estado_pago,
         CASE WHEN estado_pago = 'APROBADO' THEN pagos END AS paid
  FROM {cuts} c
  LEFT JOIN {notices} p ON p.cuenta = c.cuenta AND CAST(fecha_pago AS DATE) <= fecha_corte
                       AND CAST(recibido_en AS DATE) <= fecha_corte
)
SELECT cuenta, fecha_corte, count(paid) FILTER (age < 30) AS paid_count_30d,
       count(paid) FILTER (age < 90) AS paid_count_90d,
       CAST(coalesce(sum(paid) FILTER (age < 30), 0) AS DOUBLE) AS paid_amount_30d,
       CAST(coalesce(sum(paid) FILTER (age < 90), 0) AS DOUBLE) AS paid_amount_90d,
       count(*) FILTER (age < 30 AND estado_pago = 'RECHAZADO') AS rejected_count_30d,
       CAST(min(age) FILTER (paid IS NOT NULL) AS INT) AS days_since_payment
FROM known
GROUP BY cuenta, fecha_corte
