SELECT * REPLACE (if(o_orderstatus = 'O', o_totalprice * 100, o_totalprice) AS o_totalprice)
FROM orders
