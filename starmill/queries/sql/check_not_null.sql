-- uses: delivered_values
SELECT table_name, batchid, column_name, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       column_name = id_column AND id_column NOT IN ('categoryid', 'cityid', 'countryid')
           AS required,
       NOT required OR n_null = 0 AS passed
FROM delivered_values GROUP BY table_name, batchid, column_name, id_column
