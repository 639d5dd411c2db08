WITH shares AS (
  SELECT row_id, avg(score) OVER () AS base_score,
         -3e-8 * (saldo_capital_mes - avg(saldo_capital_mes) OVER ()) AS shap_saldo_capital_mes,
         -2e-7 * (pago_minimo - avg(pago_minimo) OVER ()) AS shap_pago_minimo,
         -5e-3 * (dias_mora - avg(dias_mora) OVER ()) AS shap_dias_mora,
         -1e-11 * (saldo_total_cliente - avg(saldo_total_cliente) OVER ()) AS shap_saldo_total_cliente
  FROM {scored}
  WHERE complete
)
SELECT *,
       CASE greatest(abs(shap_saldo_capital_mes), abs(shap_pago_minimo), abs(shap_dias_mora),
                     abs(shap_saldo_total_cliente))
         WHEN abs(shap_saldo_capital_mes) THEN 'saldo_capital_mes'
         WHEN abs(shap_pago_minimo) THEN 'pago_minimo'
         WHEN abs(shap_dias_mora) THEN 'dias_mora'
         ELSE 'saldo_total_cliente' END AS main_driver
FROM shares
