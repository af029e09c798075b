-- uses: product_lines
WITH described AS (
    SELECT upi, description[:56] AS description FROM product_lines WHERE recency = 1
), cells AS (
    SELECT DISTINCT upi, unnest(description) AS value, unnest(range(220, 276)) AS place
    FROM described
), varying AS (
    SELECT upi, place, name FROM cells JOIN swap_fields USING (place) GROUP BY ALL
    HAVING count(*) > 1
)
SELECT upi, count(DISTINCT description) AS descriptions, count(*) AS mart_rows,
       (SELECT list(name ORDER BY place) FROM varying v WHERE v.upi = d.upi) AS differing_fields
FROM described d GROUP BY upi HAVING descriptions > 1
