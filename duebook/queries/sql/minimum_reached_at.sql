WITH running AS (
  SELECT DISTINCT cuenta, fecha_pago, sum(pagos) OVER (PARTITION BY cuenta ORDER BY fecha_pago) AS paid
  FROM {approved}
  WHERE pagos IS NOT NULL AND fecha_pago IS NOT NULL
)
SELECT row_id, cuenta, min(fecha_pago) AS first_payment_at,
       min(fecha_pago) FILTER ({compliance:paid} <> 'NO CUMPLE') AS partial_at,
       min(fecha_pago) FILTER ({compliance:paid} = 'CUMPLE TOTAL') AS total_at
FROM {cleaned:obligations} JOIN running USING (cuenta)
WHERE pago_minimo > 0
GROUP BY row_id, cuenta
