WITH titled AS (
  SELECT delivery_id, file_kind,
         CASE file_kind
           WHEN 'obligations' THEN ['identificacion', 'obligacion', 'saldo_capital_mes',
                                    'pago_minimo', 'dias_mora', 'estado_cliente']
           WHEN 'payments' THEN ['cuenta', 'pagos', 'estado_pago']
           WHEN 'phones' THEN ['identificacion', 'telefono'] END AS required,
         CASE WHEN line_text <> '' AND required IS NOT NULL THEN [
           replace(lower(regexp_replace(
             f, '^[[:space:]\x1c-\x1f\x{85}\x{a0}]+|[[:space:]\x1c-\x1f\x{85}\x{a0}]+$', '', 'g'
           )), ' ', '_')
           FOR f IN fields
         ] END AS titles,
         [if(file_kind = 'phones' AND t = 'telefono_1', 'telefono', t) FOR t IN titles] AS names
  FROM {split_lines}
  WHERE is_header
)
SELECT delivery_id, file_kind, names,
       list_sort([r FOR r IN required IF NOT list_contains(names, r)]) AS absent,
       CASE WHEN names IS NULL THEN 'UNREADABLE'
            WHEN list_unique(names) < len(names) THEN 'DUPLICATE_COLUMN'
            WHEN len(absent) > 0 THEN 'MISSING_COLUMN'
            ELSE 'OK' END AS verdict
FROM titled
