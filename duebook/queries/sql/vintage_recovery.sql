WITH intakes AS (
  SELECT cuenta, fecha_corte AS vintage, coalesce(saldo_capital_mes, 0) AS balance
  FROM {cuts}
  QUALIFY fecha_corte = min(fecha_corte) OVER (PARTITION BY cuenta)
), vintages AS (
  SELECT vintage, count(*) AS vintage_accounts, CAST(sum(balance) AS DOUBLE) AS starting_balance
  FROM intakes
  GROUP BY vintage
), months AS (
  SELECT vintage, CAST(date_diff('month', vintage, fecha_pago) AS INT) AS months_on_book,
         sum(pagos) AS amount, count(DISTINCT cuenta) AS paying_accounts
  FROM {approved} JOIN intakes USING (cuenta)
  WHERE pagos IS NOT NULL AND fecha_pago >= date_trunc('month', vintage)
  GROUP BY ALL
)
SELECT vintage, months_on_book, vintage_accounts, starting_balance, {double:amount} AS collected,
       paying_accounts,
       sum(amount) OVER (PARTITION BY vintage ORDER BY months_on_book) / nullif(starting_balance, 0)
         AS cumulative_recovery
FROM months JOIN vintages USING (vintage)
