SELECT identificacion, telefono_limpio, tipo_telefono, min(recibido_en) AS first_seen,
       max(recibido_en) AS last_seen, count(*) AS times_reported
FROM {valid_phones}
WHERE identificacion IS NOT NULL
GROUP BY ALL
