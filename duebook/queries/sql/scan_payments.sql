SELECT * REPLACE (CAST({number:pagos} AS DOUBLE) AS pagos) FROM {delivered_payments}
