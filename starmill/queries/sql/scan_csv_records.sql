-- uses: file_headers
SELECT path, batchid, source,
       [CASE WHEN name = 'countrycode' AND cells[list_position(names, name)] = 'NA' THEN 'NA'
             WHEN cells[list_position(names, name)] NOT IN
                  ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')
             THEN cells[list_position(names, name)] END FOR name IN declared] AS fields,
       len(cells) > len(names) AS surplus
FROM split_lines JOIN file_headers USING (path)
WHERE place > 1
