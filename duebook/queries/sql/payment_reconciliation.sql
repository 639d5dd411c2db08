WITH judged AS (
  SELECT pago_id, pagos, matches,
         CASE WHEN estado_pago IS DISTINCT FROM 'APROBADO' THEN 'NOT_APPROVED'
              WHEN pagos IS NULL THEN 'NO_AMOUNT'
              WHEN cuenta IS NULL THEN 'NO_ACCOUNT'
              WHEN matches IS NULL THEN 'ORPHAN'
              WHEN matches = 1 THEN 'MATCHED_ONCE'
              ELSE 'MATCHED_MANY' END AS outcome
  FROM {notices}
  LEFT JOIN (SELECT cuenta, count(*) AS matches FROM {cleaned:obligations} GROUP BY 1) USING (cuenta)
)
SELECT outcome, count(pago_id) AS payment_rows, CAST(coalesce(sum(pagos), 0) AS DOUBLE) AS amount,
       CAST(coalesce(sum(pagos * matches) FILTER (outcome LIKE 'MATCHED%'), 0) AS DOUBLE)
         AS credited_amount
FROM unnest(['NOT_APPROVED', 'NO_AMOUNT', 'NO_ACCOUNT', 'ORPHAN', 'MATCHED_ONCE', 'MATCHED_MANY'])
  AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
