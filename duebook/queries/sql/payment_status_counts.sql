SELECT {text:estado_pago} AS estado_pago, count(*) AS payment_rows FROM payments GROUP BY 1
