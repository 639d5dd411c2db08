SELECT delivery_id, file_kind, array_to_string(names, ',') AS column_names,
       CASE WHEN len(absent) > 0 THEN array_to_string(absent, ',') END AS missing_columns, verdict,
       coalesce(data_lines, 0) AS data_lines
FROM {headers}
LEFT JOIN (SELECT delivery_id, file_kind, count(*) AS data_lines FROM {data_lines} GROUP BY ALL)
  USING (delivery_id, file_kind)
