-- uses: batch_manifest
SELECT batchid, present,
       [s FOR s IN ['cities', 'countries', 'sales'] IF NOT list_contains(present, s)] AS missing,
       len(missing) = 0 AS complete,
       list_has_any(present, ['customers', 'employes'])
           AND NOT list_has_all(present, ['cities', 'countries']) AS loses_geography
FROM (
    SELECT batchid, list_sort(list_distinct(list(source))) AS present
    FROM batch_manifest WHERE batchid IS NOT NULL GROUP BY batchid
)
