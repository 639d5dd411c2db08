SELECT row_id, {folded:producto} AS producto_normalizado,
       {folded:observacion} AS observacion_normalizada
FROM obligations
