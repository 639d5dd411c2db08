WITH scored AS (SELECT target_pago, prediction FROM {scored} WHERE complete),
classes AS (
  SELECT class, count(*) FILTER (target_pago = class) AS support,
         count(*) FILTER (target_pago = class AND prediction = class) AS hits,
         coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
         coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
  FROM range(2) both_classes (class) LEFT JOIN scored ON class IN (target_pago, prediction)
  GROUP BY class
), lines AS (
  SELECT CAST(class AS VARCHAR) AS report_row, p, r, f, support FROM classes
  UNION ALL
  SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes
  UNION ALL
  SELECT 'weighted', sum(COLUMNS(['p', 'r', 'f']) * support) / greatest(sum(support), 1), sum(support)
  FROM classes
)
SELECT report_row, p AS "precision", r AS recall, f AS f1, CAST(support AS BIGINT) AS support,
       (SELECT sum(hits) / greatest(sum(support), 1) FROM classes) AS accuracy
FROM lines
