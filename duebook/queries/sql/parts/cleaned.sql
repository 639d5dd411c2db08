SELECT *, {key:obligacion_num} AS cuenta, {band:dias_mora} AS rango_dias_mora,
       CASE WHEN regexp_full_match(estado_cliente, '[[:space:]]*[-+.eE0-9]+[[:space:]]*')
             AND TRY_CAST(estado_cliente AS DOUBLE) = 1
            THEN 'CON_ACUERDO' ELSE 'SIN_ACUERDO' END AS estado_origen
FROM (
  SELECT * REPLACE (
           {key:identificacion} AS identificacion,
           {text:obligacion} AS obligacion,
           {number:saldo_capital_mes} AS saldo_capital_mes,
           {number:pago_minimo} AS pago_minimo,
           {number:dias_mora} AS dias_mora,
           {text:estado_cliente} AS estado_cliente,
           {text:producto} AS producto
         ),
         nullif(regexp_extract({text:obligacion}, '[0-9]+'), '') AS obligacion_num
  FROM $1
)
