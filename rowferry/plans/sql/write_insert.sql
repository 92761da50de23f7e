SELECT l_orderkey, CAST(l_linenumber AS BIGINT) AS l_linenumber, l_partkey, l_quantity
FROM lineitem
WHERE l_linenumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber ORDER BY l_partkey NULLS FIRST, l_quantity NULLS FIRST
) = 1
