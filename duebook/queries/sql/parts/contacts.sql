SELECT identificacion,
       string_agg(telefono_limpio, ',' ORDER BY telefono_limpio)
         FILTER (tipo_telefono = 'CELULAR') AS celulares,
       string_agg(telefono_limpio, ',' ORDER BY telefono_limpio)
         FILTER (tipo_telefono = 'FIJO') AS fijos,
       count(*) FILTER (tipo_telefono = 'CELULAR') AS num_celulares,
       count(*) FILTER (tipo_telefono = 'FIJO') AS num_fijos
FROM {valid_phones}
WHERE identificacion IS NOT NULL
GROUP BY identificacion
