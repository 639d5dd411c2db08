SELECT row_id, identificacion, obligacion, num_pagos, {double:total_pagos} AS total_pagos
FROM {portfolio}
WHERE num_pagos > 0
