-- The batches before the first one with a fault.
-- uses: discover_batches, validate_csv_records
SELECT batchid FROM discover_batches WHERE batchid < ALL (SELECT batchid FROM validate_csv_records)
