SELECT cuenta, {double:total_pagos} AS total_pagos, num_pagos FROM {totals}
