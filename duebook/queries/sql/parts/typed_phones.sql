SELECT *,
       CASE WHEN regexp_full_match(telefono_limpio, '7[0-5][0-9]{8}') THEN 'CELULAR'
            WHEN regexp_full_match(telefono_limpio, '[1-5][0-9]{6}') THEN 'FIJO' END AS tipo_telefono
FROM (
  SELECT * REPLACE ({key:identificacion} AS identificacion), {text:telefono_1} AS telefono,
         nullif(regexp_replace(telefono, '[^0-9]', '', 'g'), '') AS telefono_limpio
  FROM phones
)
