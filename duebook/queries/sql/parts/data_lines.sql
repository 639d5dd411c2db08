SELECT line_id, delivery_id, file_kind, line_text, fields, names,
       CASE WHEN verdict <> 'OK' THEN 'BAD_HEADER'
            WHEN fields IS NULL THEN 'BAD_QUOTING'
            WHEN len(fields) > len(names) THEN 'TOO_MANY_FIELDS' END AS reason
FROM {split_lines} JOIN {headers} USING (delivery_id, file_kind)
WHERE NOT is_header AND line_text <> ''
