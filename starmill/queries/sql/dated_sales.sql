-- Raw sales with their parsed day, and whether the date text is malformed.
SELECT *, day IS NULL AND coalesce(salesdate, '') <> '' AS bad_date
FROM (
    SELECT *, CASE WHEN regexp_full_match(salesdate, '[0-9]{8}') AND salesdate NOT LIKE '0000%'
                   THEN try_strptime(salesdate, '%Y%m%d')::DATE END AS day
    FROM raw_sales
)
