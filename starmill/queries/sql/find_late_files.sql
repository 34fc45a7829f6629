-- uses: file_headers
WITH files AS (
    SELECT path, batchid, table_name, max(arrived_at) AS arrived_at, n_records
    FROM file_headers JOIN landing_lines USING (path) GROUP BY ALL
)
SELECT f.path, f.batchid, f.table_name, f.arrived_at, max(other.batchid) AS overtaken_by,
       f.n_records
FROM files f JOIN files other ON other.batchid > f.batchid AND other.arrived_at < f.arrived_at
GROUP BY ALL
