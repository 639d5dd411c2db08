SELECT target_pago, prediction, count(row_id) AS obligation_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (target_pago, prediction)
LEFT JOIN {scored} USING (target_pago, prediction)
GROUP BY ALL
