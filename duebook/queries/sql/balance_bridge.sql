WITH balances AS (
  SELECT cuenta, fecha_corte, cut_number, next_cut, coalesce(saldo_capital_mes, 0) AS balance
  FROM {cuts} JOIN {calendar} USING (fecha_corte)
), pairs AS (
  SELECT fecha_corte, opening, closing
  FROM (SELECT cuenta, next_cut AS fecha_corte, balance AS opening FROM balances
        WHERE next_cut IS NOT NULL)
  FULL JOIN (SELECT cuenta, fecha_corte, balance AS closing FROM balances WHERE cut_number > 1)
    USING (cuenta, fecha_corte)
)
SELECT fecha_corte, CAST(sum(opening) AS DOUBLE) AS opening_balance,
       count(*) FILTER (opening IS NULL) AS entered_accounts,
       CAST(coalesce(sum(closing) FILTER (opening IS NULL), 0) AS DOUBLE) AS entered_balance,
       count(*) FILTER (closing IS NULL) AS left_accounts,
       CAST(coalesce(sum(opening) FILTER (closing IS NULL), 0) AS DOUBLE) AS left_balance,
       CAST(coalesce(sum(closing - opening) FILTER (closing > opening), 0) AS DOUBLE) AS increases,
       CAST(coalesce(sum(opening - closing) FILTER (closing < opening), 0) AS DOUBLE) AS decreases,
       CAST(sum(closing) AS DOUBLE) AS closing_balance
FROM pairs
GROUP BY fecha_corte
