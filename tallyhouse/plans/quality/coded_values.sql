-- uses: product_tests
SELECT test[1] AS column_name, test[2] AS value, regexp_full_match(test[2], test[3]) AS is_allowed,
       count(test[2]) AS occurrences
FROM (SELECT unnest(coded) AS test FROM product_tests) GROUP BY ALL
