WITH cells AS (
  SELECT unnest([product_family, 'ALL']) AS name, points AS value, target_pago AS label
  FROM {scored} JOIN {families} USING (row_id)
)
SELECT name AS product_family, coalesce(positives, 0) AS positives,
       coalesce(negatives, 0) AS negatives, auc
FROM {areas:cells} FULL JOIN (VALUES ('ALL')) overall (name) USING (name)
