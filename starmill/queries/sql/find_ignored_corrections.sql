-- uses: loaded_sales
SELECT salesid AS sales_id, batchid, insert_date, count(*) AS n_rows,
       [name FOR name IN ['salespersonid', 'customerid', 'productid', 'quantity', 'discount',
                          'totalprice', 'salesdate', 'transactionnumber']
        IF list_contains(flatten(list(changed)), name)] AS changed_columns
FROM (
    SELECT salesid, s.batchid, l.batchid AS insert_date, list_distinct([
        if(s.salespersonid IS DISTINCT FROM l.salespersonid, 'salespersonid', NULL),
        if(s.customerid IS DISTINCT FROM l.customerid, 'customerid', NULL),
        if(s.productid IS DISTINCT FROM l.productid, 'productid', NULL),
        if(s.quantity IS DISTINCT FROM l.quantity, 'quantity', NULL),
        if(s.discount IS DISTINCT FROM l.discount, 'discount', NULL),
        if(s.totalprice IS DISTINCT FROM l.totalprice, 'totalprice', NULL),
        if(s.salesdate IS DISTINCT FROM l.salesdate, 'salesdate', NULL),
        if(s.transactionnumber IS DISTINCT FROM l.transactionnumber, 'transactionnumber', NULL)
    ]) AS changed
    FROM clean_sales s JOIN loaded_sales l USING (salesid) WHERE s.batchid > l.batchid
)
WHERE len(changed) > 0 GROUP BY salesid, batchid, insert_date
