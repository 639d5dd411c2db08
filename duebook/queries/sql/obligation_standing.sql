SELECT row_id, {double:dias_mora} AS dias_mora, rango_dias_mora, estado_origen
FROM {cleaned:obligations}
