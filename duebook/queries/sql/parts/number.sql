TRY_CAST(regexp_extract(
  replace(regexp_replace($1, '[$ .]', '', 'g'), ',', '.'),
  '^[[:space:]]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[[:space:]]*$', 1
) AS DECIMAL(24, 6))
