WITH decoded AS (
  SELECT line_id, delivery_id, file_kind, if(file_kind = 'payments', '|', chr(9)) AS sep,
         line_id = min(line_id) OVER (PARTITION BY delivery_id, file_kind) AS is_header,
         coalesce(array_to_string(
           [chr(CAST('0x' || byte AS INT)) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''
         ), '') AS line_text,
         '("(?:[^"]|"")*"|[^"' || sep || '][^' || sep || ']*|)[' || sep || ']' AS field
  FROM extract_lines
)
SELECT line_id, delivery_id, file_kind, is_header, line_text,
       CASE WHEN regexp_full_match(line_text || sep, '(?:' || field || ')*') THEN [
         if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || sep, field, 1)
       ] END AS fields
FROM decoded
