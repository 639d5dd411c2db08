WITH cells AS (
  SELECT 'obligations' AS table_name, column_name, {text:raw} AS value
  FROM obligations UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
    identificacion, obligacion, saldo_capital_mes, pago_minimo, dias_mora, estado_cliente
  ))
  UNION ALL
  SELECT 'payments', column_name, {text:raw}
  FROM payments UNPIVOT INCLUDE NULLS (raw FOR column_name IN (cuenta, pagos, estado_pago))
  UNION ALL
  SELECT 'phones', column_name, {text:raw}
  FROM phones UNPIVOT INCLUDE NULLS (raw FOR column_name IN (identificacion, telefono_1))
), fields AS (
  SELECT table_name, unnest(names) AS column_name
  FROM (VALUES
    ('obligations', ['identificacion', 'obligacion', 'saldo_capital_mes', 'pago_minimo',
                     'dias_mora', 'estado_cliente']),
    ('payments', ['cuenta', 'pagos', 'estado_pago']),
    ('phones', ['identificacion', 'telefono_1'])
  ) layouts (table_name, names)
)
SELECT table_name, column_name, count(cells.column_name) AS total_rows,
       total_rows - count(value) AS missing_rows, count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INT) AS max_length,
       count(value) FILTER (
         CASE WHEN column_name IN ('saldo_capital_mes', 'pago_minimo', 'dias_mora', 'pagos')
                THEN {number:value} IS NULL
              WHEN column_name = 'obligacion' THEN NOT regexp_matches(value, '[0-9]')
              WHEN column_name = 'telefono_1' THEN NOT regexp_full_match(
                regexp_replace(value, '[^0-9]', '', 'g'), '7[0-5][0-9]{8}|[1-5][0-9]{6}'
              ) END
       ) AS unusable_rows
FROM fields LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
