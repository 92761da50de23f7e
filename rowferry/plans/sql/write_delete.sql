SELECT * FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F'
