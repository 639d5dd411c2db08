SELECT * REPLACE ({double:pagos} AS pagos) FROM {approved}
