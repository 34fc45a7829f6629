-- Every row of the seven raw tables, with its values as a list of text.
-- uses: declared_columns
SELECT replace('raw_' || source, 'employes', 'employees') AS table_name, batchid,
       cells[1]::BIGINT AS key_value, declared, cells[:-2] AS cells
FROM (
    SELECT 'sales' AS source, batchid, [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM raw_sales
    UNION ALL SELECT 'customers', batchid, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_customers
    UNION ALL SELECT 'employes', batchid, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_employees
    UNION ALL SELECT 'products', batchid, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_products
    UNION ALL SELECT 'categories', batchid, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_categories
    UNION ALL SELECT 'cities', batchid, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_cities
    UNION ALL SELECT 'countries', batchid, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_countries
)
JOIN declared_columns USING (source)
