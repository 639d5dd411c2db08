WITH gaps AS (
  SELECT *, fecha_pago > lag(fecha_pago) OVER timeline + INTERVAL 30 MINUTE AS opens
  FROM {notices}
  WHERE cuenta IS NOT NULL AND fecha_pago IS NOT NULL
  WINDOW timeline AS (PARTITION BY cuenta ORDER BY fecha_pago)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cuenta ORDER BY fecha_pago) AS session FROM gaps
)
SELECT cuenta, min(fecha_pago) AS first_attempt, max(fecha_pago) AS last_attempt, count(*) AS notices,
       count(*) FILTER (estado_pago = 'APROBADO') AS approved,
       count(*) FILTER (estado_pago = 'RECHAZADO') AS rejected,
       CAST(coalesce(sum(pagos) FILTER (estado_pago = 'APROBADO'), 0) AS DOUBLE) AS approved_amount
FROM numbered
GROUP BY cuenta, session
