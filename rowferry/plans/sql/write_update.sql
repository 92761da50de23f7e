SELECT * REPLACE (if(o_orderstatus = 'P', '1-URGENT', o_orderpriority) AS o_orderpriority)
FROM orders
