SELECT row_id, identificacion, cuenta, {double:pago_minimo} AS pago_minimo,
       {double:total_pagos} AS total_pagos, cumple_pago_minimo
FROM {portfolio}
WHERE cumple_pago_minimo <> 'NO CUMPLE'
