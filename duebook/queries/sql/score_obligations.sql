SELECT row_id, target_pago, score, probability, prediction FROM {scored}
