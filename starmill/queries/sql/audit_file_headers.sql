-- uses: file_headers
SELECT path, batchid, source,
       [name FOR name IN declared IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(declared, name)] AS extra_columns,
       places <> list_sort(places) AS reordered, n_records
FROM (
    SELECT *, [list_position(names, n) FOR n IN declared IF list_contains(names, n)] AS places
    FROM file_headers
)
