SELECT line_id, delivery_id, {field:identificacion} AS identificacion, {field:telefono} AS telefono,
       {field:fuente} AS fuente
FROM {data_lines}
WHERE file_kind = 'phones' AND reason IS NULL
