WITH master AS (
  SELECT cuenta, struct_pack(identificacion, saldo_capital_mes, pago_minimo, dias_mora) AS stored,
         min(fecha_corte) OVER account AS first_cut, max(fecha_corte) OVER account AS previous_cut
  FROM {cuts}
  WINDOW account AS (PARTITION BY cuenta)
  QUALIFY fecha_corte = previous_cut
), latest AS (
  SELECT cuenta, struct_pack(identificacion, saldo_capital_mes, pago_minimo, dias_mora) AS sent
  FROM {cleaned:obligations}
  WHERE cuenta IS NOT NULL
  QUALIFY row_id = max(row_id) OVER (PARTITION BY cuenta)
)
SELECT cuenta, kept.identificacion, {double:kept.saldo_capital_mes} AS saldo_capital_mes,
       {double:kept.pago_minimo} AS pago_minimo, {double:kept.dias_mora} AS dias_mora,
       CASE WHEN stored IS NULL THEN 'INSERTED'
            WHEN sent IS NULL THEN 'CLOSED'
            WHEN stored IS NOT DISTINCT FROM sent THEN 'UNCHANGED'
            ELSE 'UPDATED' END AS merge_action,
       first_cut, previous_cut
FROM (SELECT *, coalesce(sent, stored) AS kept FROM master FULL JOIN latest USING (cuenta))
