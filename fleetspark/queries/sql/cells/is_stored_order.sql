(upper({trimmed($1)}) IN (SELECT upper({trimmed(order_number)}) FROM part_logs)) IS TRUE
