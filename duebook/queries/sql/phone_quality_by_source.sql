WITH judged AS (
  SELECT identificacion, {text:fuente} AS fuente,
         CASE WHEN telefono IS NULL THEN 'MISSING'
              WHEN tipo_telefono IS NOT NULL THEN tipo_telefono
              WHEN telefono_limpio IS NULL THEN 'NO_DIGITS'
              WHEN length(telefono_limpio) IN (7, 10) THEN 'BAD_PREFIX'
              ELSE 'BAD_LENGTH' END AS outcome
  FROM {typed_phones}
)
SELECT fuente, outcome, count(*) AS phone_rows, count(DISTINCT identificacion) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY fuente) AS share_of_source
FROM judged
GROUP BY fuente, outcome
