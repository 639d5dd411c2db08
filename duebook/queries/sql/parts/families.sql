SELECT row_id,
       CASE WHEN name LIKE '%credito%' OR name LIKE '%cx%' THEN 'CREDITO'
            WHEN name LIKE '%tarjeta%' THEN 'TARJETA'
            WHEN name LIKE '%hipotec%' THEN 'HIPOTECARIO'
            WHEN name LIKE '%vehicul%' THEN 'VEHICULO'
            WHEN name LIKE '%rotativo%' THEN 'ROTATIVO'
            WHEN name IS NOT NULL THEN 'OTRO'
            ELSE 'SIN DATO' END AS product_family
FROM (SELECT row_id, {folded:producto} AS name FROM obligations)
