SELECT * FROM {typed_phones} WHERE tipo_telefono IS NOT NULL
