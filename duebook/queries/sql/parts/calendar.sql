SELECT fecha_corte, row_number() OVER by_date AS cut_number,
       lead(fecha_corte) OVER by_date AS next_cut
FROM (SELECT DISTINCT fecha_corte FROM {cuts})
WINDOW by_date AS (ORDER BY fecha_corte)
