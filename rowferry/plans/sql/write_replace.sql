SELECT * FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F'
UNION ALL BY NAME
SELECT o_orderkey, o_orderstatus, o_totalprice FROM orders WHERE o_orderstatus = 'F'
