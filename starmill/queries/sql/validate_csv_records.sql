-- uses: record_faults
SELECT path, column_name, rule, batchid, count(*) AS n_records
FROM record_faults JOIN numbered_records USING (record) GROUP BY ALL
