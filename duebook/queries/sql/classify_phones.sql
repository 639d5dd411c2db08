SELECT identificacion, telefono, telefono_limpio, tipo_telefono FROM {typed_phones}
