SELECT row_id, identificacion, target_pago,
       if(identificacion IS NULL, 0, max(target_pago) OVER (PARTITION BY identificacion))
         AS target_cliente
FROM {portfolio}
