-- Each routed file with its header's names, its source's columns and its number of records.
-- uses: split_lines, declared_columns
SELECT path, batchid, source, table_name, declared,
       coalesce([lower(name) FOR name IN cells], []) AS names,
       (SELECT count(*) FROM split_lines l WHERE l.path = m.path AND l.place > 1) AS n_records
FROM batch_manifest m
JOIN declared_columns USING (source)
LEFT JOIN (SELECT * FROM split_lines WHERE place = 1) USING (path)
