-- Every single value of the seven raw tables, as text.
-- uses: delivered_rows
SELECT table_name, batchid, key_value, unnest(declared) AS column_name, unnest(cells) AS value,
       declared[1] AS id_column
FROM delivered_rows
