SELECT row_id, {text:producto} AS producto, nullif(product_family, 'SIN DATO') AS product_family
FROM obligations JOIN {families} USING (row_id)
