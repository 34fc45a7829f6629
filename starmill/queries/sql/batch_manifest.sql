SELECT path, batchid, status, if(status = 'routed', token, NULL) AS source,
       replace(source, 'employes', 'employee') AS table_name,
       CASE WHEN source = 'categories' THEN '|' WHEN source IS NOT NULL THEN ';' END AS delimiter,
       n_lines
FROM (
    SELECT *, regexp_extract(path, '^(\d{8})/', 1) AS folder, split(path, '/')[-1] AS name,
           split_part(name, '.', 2) AS token,
           if(folder LIKE '0000%', NULL, try_strptime(folder, '%Y%m%d')::DATE) AS batchid,
           CASE WHEN batchid IS NULL THEN 'no_batch'
                WHEN NOT (starts_with(name, folder) AND ends_with(name, '.csv')) THEN 'bad_name'
                WHEN token NOT IN ('categories', 'cities', 'countries', 'customers', 'employes',
                                   'products', 'sales') THEN 'unknown_source'
                ELSE 'routed' END AS status
    FROM (SELECT path, count(*) AS n_lines FROM landing_lines GROUP BY path)
)
