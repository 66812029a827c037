-- Orders with a part and supplier that some returned line has too.
WITH keys AS (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem WHERE l_returnflag = 'R'),
hit AS (SELECT l.l_orderkey, count(*) AS lines, sum(l.l_quantity)::DOUBLE AS quantity, max(l.l_shipdate)::TIMESTAMP AS last_shipped
        FROM lineitem l JOIN keys k ON k.l_partkey = l.l_partkey AND k.l_suppkey = l.l_suppkey
        WHERE l.l_returnflag IS DISTINCT FROM 'R' GROUP BY l.l_orderkey)
SELECT h.l_orderkey AS order_key, o.o_custkey AS customer_key, c.c_name AS customer_name, h.lines, h.quantity, h.last_shipped
FROM hit h LEFT JOIN orders o ON o.o_orderkey = h.l_orderkey LEFT JOIN customer c ON c.c_custkey = o.o_custkey
