SELECT identificacion, split_part(coalesce(celulares, fijos), ',', 1) AS telefono FROM {contacts}
