-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS employeeid, fields[2] AS firstname,
       fields[3] AS middleinitial, fields[4] AS lastname,
       try_cast(left(fields[5], 10) AS DATE) AS birthdate, fields[6] AS gender,
       try_cast(fields[7] AS BIGINT) AS cityid, try_cast(fields[8] AS TIMESTAMP) AS hiredate,
       batchid, path
FROM judged_records WHERE sound AND source = 'employes'
