SELECT 'update(orders{o_orderkey=' || o_orderkey || ',o_orderpriority=1-URGENT})' AS line
FROM orders
WHERE o_orderstatus = 'P'
