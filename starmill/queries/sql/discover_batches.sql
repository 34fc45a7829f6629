-- uses: batch_manifest
SELECT batchid, count(*) AS n_files, batchid > '2022-10-05' AS pending,
       if(pending, sum(pending::INT) OVER (ORDER BY batchid), NULL)::INT AS queue_position
FROM batch_manifest WHERE batchid IS NOT NULL GROUP BY batchid
