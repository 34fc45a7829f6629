-- The delivered row that each fact is loaded from.
-- uses: clean_sales
SELECT DISTINCT ON (salesid) * FROM clean_sales
ORDER BY batchid, salespersonid, customerid, productid, quantity, discount, totalprice, salesdate,
         transactionnumber
