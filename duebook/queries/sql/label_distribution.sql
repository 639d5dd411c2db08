SELECT target_pago, count(*) AS obligation_rows, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (complete) AS complete_rows
FROM {portfolio}
GROUP BY target_pago
