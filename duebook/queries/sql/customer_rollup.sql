SELECT * REPLACE (
         {double:saldo_total_cliente} AS saldo_total_cliente, {double:max_dias_mora} AS max_dias_mora
       )
FROM {customers}
