SELECT identificacion, tipo_telefono, telefono_limpio,
       row_number() OVER (PARTITION BY identificacion, tipo_telefono ORDER BY telefono_limpio)
         AS slot,
       lower(tipo_telefono) || '_' || slot AS slot_name
FROM {valid_phones}
WHERE identificacion IS NOT NULL
