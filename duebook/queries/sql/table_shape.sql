SELECT (SELECT count(*) FROM obligations) AS row_count,
       CAST(18 + coalesce(max(num_celulares), 0) + coalesce(max(num_fijos), 0) AS INT) AS column_count
FROM {contacts}
