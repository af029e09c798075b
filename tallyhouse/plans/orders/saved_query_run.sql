SELECT date_trunc('month', o_orderdate)::date AS month_start, o_orderstatus,
       count(*) AS order_count,
       count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS total_price
FROM orders GROUP BY ALL
