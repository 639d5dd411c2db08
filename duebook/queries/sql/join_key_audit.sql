WITH sides AS (
  SELECT 'payments' AS join_name, cuenta AS key, false AS is_source FROM {cleaned:obligations}
  UNION ALL SELECT 'payments', cuenta, true FROM {approved}
  UNION ALL SELECT 'phones', identificacion, false FROM {cleaned:obligations}
  UNION ALL SELECT 'phones', identificacion, true FROM {valid_phones}
), classed AS (
  SELECT *,
         CASE WHEN key IS NULL THEN 'NULL_KEY'
              WHEN bool_and(is_source) OVER same_key THEN 'SOURCE_ONLY'
              WHEN bool_or(is_source) OVER same_key THEN 'BOTH'
              ELSE 'OBLIGATIONS_ONLY' END AS match_class
  FROM sides
  WINDOW same_key AS (PARTITION BY join_name, key)
), grid AS (
  SELECT join_name, unnest(['BOTH', 'OBLIGATIONS_ONLY', 'SOURCE_ONLY', 'NULL_KEY']) AS match_class
  FROM (VALUES ('payments'), ('phones')) joins (join_name)
)
SELECT join_name, match_class, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (NOT is_source) AS obligation_rows, count(*) FILTER (is_source) AS source_rows
FROM grid LEFT JOIN classed USING (join_name, match_class)
GROUP BY ALL
