SELECT 'order-' || o_orderkey AS ticket, o_custkey AS customer,
       replace(o_orderpriority, '-', ': ') AS priority, 'import' AS origin
FROM orders
