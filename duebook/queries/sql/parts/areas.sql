SELECT name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
  SELECT *,
         rank() OVER (PARTITION BY name ORDER BY value)
           + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mid_rank
  FROM $1
  WHERE value IS NOT NULL
)
GROUP BY name
