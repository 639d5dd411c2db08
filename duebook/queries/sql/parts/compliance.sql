CASE WHEN {double:$1} / nullif({double:pago_minimo}, 0) > 1 THEN 'CUMPLE TOTAL'
     WHEN {double:$1} / nullif({double:pago_minimo}, 0) >= 0.7 THEN 'CUMPLE PARCIAL'
     ELSE 'NO CUMPLE' END
