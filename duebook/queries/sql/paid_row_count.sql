SELECT count(*) AS obligation_rows, count(*) FILTER (num_pagos > 0) AS paid_rows FROM {portfolio}
