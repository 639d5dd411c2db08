WITH ranked AS (
  SELECT target_pago, probability, nullif(avg(target_pago) OVER (), 0) AS overall_rate,
         10 * (row_number() OVER (ORDER BY points DESC, row_id) - 1) // count(*) OVER () + 1 AS tile
  FROM {scored}
  WHERE complete
)
SELECT CAST(tile AS INT) AS decile, count(*) AS obligation_rows,
       count(*) FILTER (target_pago = 1) AS paid_rows, avg(target_pago) AS paid_rate,
       avg(probability) AS mean_probability, paid_rate / max(overall_rate) AS lift,
       sum(paid_rows) OVER (ORDER BY tile) / nullif(sum(paid_rows) OVER (), 0) AS cumulative_capture
FROM ranked
GROUP BY tile
