WITH reached AS (
  SELECT rango_mora_cliente, saldo_total_cliente,
         CASE WHEN num_celulares > 0 THEN 'CELULAR'
              WHEN num_fijos > 0 THEN 'FIJO'
              WHEN identificacion IN (SELECT identificacion FROM {typed_phones}) THEN 'INVALID_ONLY'
              ELSE 'NO_RECORD' END AS reach
  FROM {customers} LEFT JOIN {contacts} USING (identificacion)
)
SELECT rango_mora_cliente, reach, count(*) AS customers,
       CAST(sum(saldo_total_cliente) AS DOUBLE) AS saldo_total,
       count(*) / sum(count(*)) OVER (PARTITION BY rango_mora_cliente) AS share_of_band
FROM reached
GROUP BY rango_mora_cliente, reach
