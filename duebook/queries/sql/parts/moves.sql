SELECT a.fecha_corte, a.rango_dias_mora AS from_band, coalesce(b.rango_dias_mora, 'EXIT') AS to_band,
       a.saldo_capital_mes
FROM {cuts} a
JOIN {calendar} c USING (fecha_corte)
LEFT JOIN {cuts} b ON b.cuenta = a.cuenta AND b.fecha_corte = c.next_cut
WHERE c.next_cut IS NOT NULL
