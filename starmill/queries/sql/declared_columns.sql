-- The columns of each source, in order.
SELECT source, split(names, ' ') AS declared
FROM (VALUES
    ('categories', 'categoryid categoryname'),
    ('cities', 'cityid cityname zipcode countryid'),
    ('countries', 'countryid countryname countrycode'),
    ('customers', 'customerid firstname middleinitial lastname cityid address'),
    ('employes', 'employeeid firstname middleinitial lastname birthdate gender cityid hiredate'),
    ('products', 'productid productname price categoryid class modifydate resistant isallergic '
                 || 'vitalitydays'),
    ('sales', 'salesid salespersonid customerid productid quantity discount totalprice salesdate '
              || 'transactionnumber')
) AS sources (source, names)
