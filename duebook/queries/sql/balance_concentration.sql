WITH ranked AS (
  SELECT saldo_total_cliente AS saldo,
         100 * (row_number() OVER (ORDER BY saldo DESC, identificacion) - 1) // count(*) OVER () + 1
           AS tile
  FROM {customers}
)
SELECT CAST(tile AS INT) AS top_percent, count(*) AS customers,
       CAST(sum(saldo) AS DOUBLE) AS saldo_total, CAST(min(saldo) AS DOUBLE) AS min_saldo,
       CAST(sum(sum(saldo)) OVER (ORDER BY tile) AS DOUBLE) / nullif(sum(sum(saldo)) OVER (), 0)
         AS cumulative_share
FROM ranked
GROUP BY tile
