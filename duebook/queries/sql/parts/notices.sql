SELECT pago_id, {key:cuenta} AS cuenta, {number:pagos} AS pagos, {text:estado_pago} AS estado_pago,
       {text:canal} AS canal, fecha_pago, recibido_en
FROM payments
