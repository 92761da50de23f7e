SELECT o_orderkey, o_totalprice, c_name, c_mktsegment
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey
WHERE o_orderstatus = 'O'
