-- uses: stage_employee_files
SELECT * EXCLUDE (path) REPLACE (birthdate::TEXT AS birthdate)
FROM stage_employee_files SEMI JOIN chosen_batches USING (batchid)
