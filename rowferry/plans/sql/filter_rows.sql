SELECT * FROM orders WHERE o_orderstatus = 'O' AND o_orderpriority = '1-URGENT'
