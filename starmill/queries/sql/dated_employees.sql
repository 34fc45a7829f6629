-- Raw employees with their parsed day of birth, and whether the date text is malformed.
SELECT *, day IS NULL AND coalesce(birthdate, '') <> '' AS bad_date
FROM (
    SELECT *, CASE WHEN regexp_matches(birthdate, '^\d{4}-\d\d-\d\d') AND birthdate NOT LIKE '0000%'
                   THEN try_cast(left(birthdate, 10) AS DATE) END AS day
    FROM raw_employees
)
