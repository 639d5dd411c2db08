SELECT row_id, cuenta, {double:pago_minimo} AS pago_minimo, {double:total_pagos} AS total_pagos,
       num_pagos, cumple_pago_minimo
FROM {portfolio}
