-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS salesid, try_cast(fields[2] AS BIGINT) AS salespersonid,
       try_cast(fields[3] AS BIGINT) AS customerid, try_cast(fields[4] AS BIGINT) AS productid,
       try_cast(fields[5] AS INT) AS quantity,
       try_cast(coalesce(fields[6], '0') AS DECIMAL(6, 2)) AS discount,
       try_cast(fields[7] AS DECIMAL(18, 2)) AS totalprice,
       try_strptime(fields[8], '%Y%m%d')::DATE AS salesdate, fields[9] AS transactionnumber,
       batchid, path
FROM judged_records WHERE sound AND source = 'sales'
