SELECT pago_id, {key:p.cuenta} AS cuenta, {number:p.pagos} AS pagos,
       {text:p.estado_pago} AS estado_pago, recibido_en
FROM payments p
QUALIFY 1 = row_number() OVER (
  PARTITION BY pago_id
  ORDER BY recibido_en DESC, p.estado_pago IS NOT DISTINCT FROM 'PENDIENTE',
           {text:p.estado_pago} DESC NULLS LAST, {text:p.cuenta} DESC NULLS LAST,
           {text:p.pagos} DESC NULLS LAST
)
