SELECT line_id, delivery_id, file_kind, reason, line_text FROM {data_lines} WHERE reason IS NOT NULL
