-- uses: delivered_rows
SELECT table_name, batchid, key_value, count(*) AS n_rows, count(DISTINCT cells) AS n_variants
FROM delivered_rows WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
