WITH known AS (SELECT DISTINCT cuenta FROM {cleaned:obligations}),
orphans AS (
  SELECT *, nullif(regexp_extract(cuenta, '[0-9]+'), '') AS digits
  FROM {totals} ANTI JOIN known USING (cuenta)
), guesses AS (
  SELECT cuenta, cuenta[:place - 1] || digit || cuenta[place + 1:] AS suggested_cuenta,
         'ONE_DIGIT' AS match_rule, total_pagos
  FROM orphans, generate_series(1, length(cuenta)) places (place), range(10) all_digits (digit)
  WHERE cuenta = digits
  UNION ALL
  SELECT cuenta, {key:digits}, 'EMBEDDED', total_pagos FROM orphans WHERE cuenta <> digits
)
SELECT cuenta, suggested_cuenta, match_rule, {double:total_pagos} AS total_pagos,
       count(*) OVER (PARTITION BY cuenta) AS candidates
FROM guesses
WHERE suggested_cuenta IN (SELECT cuenta FROM known)
