WITH RECURSIVE identities AS (
    SELECT DISTINCT customerid AS id,
           [lower(trim(part, ' ')) FOR part IN [firstname, lastname, address]] AS identity
    FROM raw_customers
    WHERE trim(firstname, ' ') <> '' AND trim(lastname, ' ') <> '' AND trim(address, ' ') <> ''
),
links AS (SELECT a.id AS a, b.id AS b FROM identities a JOIN identities b USING (identity)),
reachable (id, other) AS (
    SELECT customerid, customerid FROM raw_customers WHERE customerid IS NOT NULL
    UNION
    SELECT id, b FROM reachable JOIN links ON other = a
)
SELECT id AS customer_id, min(other) AS master_id, count(DISTINCT other) AS group_size
FROM reachable GROUP BY id
