-- uses: dated_sales
SELECT salesid, salespersonid, customerid, productid, quantity,
       coalesce(discount, 0)::DECIMAL(6, 2) AS discount, totalprice, day AS salesdate,
       transactionnumber, batchid
FROM dated_sales
WHERE salesid IS NOT NULL AND NOT bad_date
