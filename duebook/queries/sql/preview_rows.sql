SELECT preview, CAST(row_number() OVER (PARTITION BY preview ORDER BY row_id) AS INT) AS position, e.*
FROM {enriched} e
JOIN (VALUES ('portfolio', 0), ('paid', 1)) previews(preview, least_payments)
  ON num_pagos >= least_payments
QUALIFY position <= 5
