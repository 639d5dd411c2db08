WITH runs AS (
  SELECT *,
         cut_number - row_number() OVER (PARTITION BY cuenta, rango_dias_mora ORDER BY fecha_corte)
           AS run
  FROM {cuts} JOIN {calendar} USING (fecha_corte)
), spells AS (
  SELECT cuenta, min(fecha_corte) AS valid_from, last(next_cut ORDER BY fecha_corte) AS valid_to,
         rango_dias_mora, count(*) AS num_cuts
  FROM runs
  GROUP BY cuenta, rango_dias_mora, run
)
SELECT s.*,
       CASE WHEN valid_to IS NULL THEN 'OPEN'
            WHEN r.cuenta IS NOT NULL THEN 'CHANGED'
            ELSE 'ABSENT' END AS end_reason
FROM spells s LEFT JOIN runs r ON r.cuenta = s.cuenta AND r.fecha_corte = s.valid_to
