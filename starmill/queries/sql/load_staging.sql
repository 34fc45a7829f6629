-- uses: discover_batches, judged_records
WITH refreshes AS (
    SELECT table_name, f.batchid AS held_batch, count(DISTINCT path) AS n_files,
           count(*) FILTER (sound) AS n_rows, count(*) FILTER (NOT sound) AS n_set_aside
    FROM file_headers f LEFT JOIN judged_records USING (path) GROUP BY ALL
)
SELECT batchid, t.table_name, held_batch, coalesce(n_files, 0) AS n_files,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_set_aside, 0) AS n_set_aside
FROM (
    SELECT batchid, unnest(['sales', 'categories', 'cities', 'countries', 'customers', 'employee',
                            'products']) AS table_name
    FROM discover_batches
) t
ASOF LEFT JOIN refreshes r ON t.table_name = r.table_name AND batchid >= held_batch
