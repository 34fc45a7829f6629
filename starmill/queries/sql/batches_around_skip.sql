-- The first batch and the first one after 2022-10-06, where each may be loaded.
-- uses: discover_batches, validate_csv_records
WITH opening AS (
    SELECT min(batchid) AS batchid FROM discover_batches
    EXCEPT SELECT batchid FROM validate_csv_records
)
SELECT batchid FROM opening
UNION (
    SELECT min(batchid) FROM discover_batches
    WHERE batchid > '2022-10-06' AND NOT EXISTS (SELECT * FROM opening WHERE batchid > '2022-10-06')
    EXCEPT SELECT batchid FROM validate_csv_records
)
