SELECT row_id, identificacion, obligacion, {double:saldo_capital_mes} AS saldo_capital_mes,
       {double:pago_minimo} AS pago_minimo, {double:dias_mora} AS dias_mora, estado_cliente,
       producto, {text:observacion} AS observacion, obligacion_num,
       {double:total_pagos} AS total_pagos, num_pagos, celulares, fijos, tipo_cliente, estado_origen,
       {double:saldo_total_cliente} AS saldo_total_cliente, rango_dias_mora, rango_mora_cliente,
       cumple_pago_minimo
FROM {portfolio} LEFT JOIN {contacts} USING (identificacion)
