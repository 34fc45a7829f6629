-- uses: priced_products
SELECT productid, productname, amount AS price, categoryid, class, modifydate, resistant,
       isallergic, vitalitydays, batchid
FROM priced_products
WHERE productid IS NOT NULL AND NOT bad_price
