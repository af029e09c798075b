-- uses: product_tests
-- Each staged record with the names of its missing and of its invalid columns, in table order.
SELECT * EXCLUDE (mandatory, coded),
       [name FOR name IN json_keys(mandatory) IF trim(coalesce(mandatory ->> name, ''), ' ') = '']
           AS missing,
       [test[1] FOR test IN coded IF NOT regexp_full_match(test[2], test[3])] AS invalid
FROM product_tests WHERE audit_id IS NOT NULL
