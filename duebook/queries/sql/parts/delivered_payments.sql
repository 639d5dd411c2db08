SELECT line_id, delivery_id, {field:cuenta} AS cuenta, {field:pagos} AS pagos,
       {field:estado_pago} AS estado_pago, {field:canal} AS canal
FROM {data_lines}
WHERE file_kind = 'payments' AND reason IS NULL
