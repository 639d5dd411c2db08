WITH obligations AS (SELECT line_id AS row_id, * FROM {delivered_obligations}),
     payments AS {delivered_payments},
     phones AS (SELECT identificacion, telefono AS telefono_1 FROM {delivered_phones})
SELECT row_id AS line_id, * EXCLUDE (row_id) FROM {enriched}
