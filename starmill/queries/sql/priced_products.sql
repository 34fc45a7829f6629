-- Raw products with their parsed price, and whether the price text is malformed.
SELECT *, amount IS NULL AND coalesce(digits, '') <> '' AS bad_price
FROM (
    SELECT *, trim(replace(price, ',', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(digits AS DECIMAL(18, 2)) END AS amount
    FROM raw_products
)
