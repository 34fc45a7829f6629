-- One row per record and broken rule.
-- uses: numbered_records, audit_file_headers
WITH cells AS (
    SELECT record, source, unnest(declared) AS name, unnest(fields) AS value, declared[1] AS id_name
    FROM numbered_records JOIN declared_columns USING (source)
)
SELECT record, '*' AS column_name, 'surplus_fields' AS rule FROM numbered_records WHERE surplus
UNION ALL
SELECT record, '*', 'unknown_column' FROM numbered_records JOIN audit_file_headers USING (path)
WHERE len(extra_columns) > 0
UNION ALL
SELECT record, name, 'missing_id' FROM cells
WHERE name = id_name AND value IS NULL AND source IN ('sales', 'customers', 'employes', 'products')
UNION ALL
SELECT record, name, 'too_long' FROM cells
WHERE length(value) > CASE
    WHEN name IN ('categoryname', 'transactionnumber') THEN 255
    WHEN name IN ('cityname', 'countryname', 'firstname', 'lastname') THEN 100
    WHEN name = 'productname' THEN 50
    WHEN name IN ('class', 'resistant') THEN 25
    WHEN name IN ('zipcode', 'vitalitydays') THEN 10
    WHEN name IN ('countrycode', 'middleinitial') THEN 5
    WHEN name = 'gender' THEN 3 END
UNION ALL
SELECT record, name, 'bad_value'
FROM (SELECT *, trim(replace(value, ',', ''), ' ') AS digits FROM cells WHERE value IS NOT NULL)
WHERE NOT CASE
    WHEN name LIKE '%id' THEN regexp_full_match(value, '-?\d+(\.0)?')
        AND try_cast(split_part(value, '.', 1) AS BIGINT) IS NOT NULL
    WHEN name = 'quantity' THEN regexp_full_match(value, '-?\d+(\.0)?')
        AND try_cast(split_part(value, '.', 1) AS INT) IS NOT NULL
    WHEN name = 'discount' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
        AND try_cast(value AS DECIMAL(6, 2)) IS NOT NULL
    WHEN name = 'totalprice' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
        AND try_cast(value AS DECIMAL(18, 2)) IS NOT NULL
    WHEN name = 'price' THEN digits = '' OR regexp_full_match(digits, '-?\d+(\.\d+)?')
        AND try_cast(digits AS DECIMAL(18, 2)) IS NOT NULL
    WHEN name LIKE '%date' AND value LIKE '0000%' THEN false
    WHEN name = 'salesdate' THEN regexp_full_match(value, '\d{8}')
        AND try_strptime(value, '%Y%m%d') IS NOT NULL
    WHEN name = 'birthdate' THEN regexp_matches(value, '^\d{4}-\d\d-\d\d')
        AND try_cast(left(value, 10) AS DATE) IS NOT NULL
    WHEN name IN ('modifydate', 'hiredate')
        THEN regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
        AND try_cast(left(value, 10) AS DATE) IS NOT NULL
    WHEN name = 'isallergic' THEN lower(value) IN ('true', 'false')
    ELSE true END
