WITH judged AS (
  SELECT target_pago, unnest(range(1, 100)) AS pct, probability FROM {scored} WHERE complete
), counts AS (
  SELECT CAST(pct AS INT) AS threshold_pct,
         count(*) FILTER (target_pago = 1 AND probability > pct / 100) AS tp,
         count(*) FILTER (target_pago = 0 AND probability > pct / 100) AS fp,
         count(*) FILTER (target_pago = 1) - tp AS fn, count(*) FILTER (target_pago = 0) - fp AS tn,
         tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
         2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
  FROM range(1, 100) thresholds (pct) LEFT JOIN judged USING (pct)
  GROUP BY pct
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM counts
