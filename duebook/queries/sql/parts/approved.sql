SELECT * EXCLUDE (estado_pago) FROM {notices} WHERE estado_pago = 'APROBADO'
