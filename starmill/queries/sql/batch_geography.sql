-- One row per city and batch, with the country of the same batch.
SELECT city.*, country.countryid AS known_countryid, countryname, countrycode
FROM (SELECT DISTINCT ON (cityid, batchid) * FROM raw_cities ORDER BY ALL) city
LEFT JOIN (SELECT DISTINCT ON (countryid, batchid) * FROM raw_countries ORDER BY ALL) country
    ON city.countryid = country.countryid AND city.batchid = country.batchid
