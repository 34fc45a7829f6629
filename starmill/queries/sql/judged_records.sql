-- uses: record_faults
SELECT *, record NOT IN (SELECT record FROM record_faults) AS sound FROM numbered_records
