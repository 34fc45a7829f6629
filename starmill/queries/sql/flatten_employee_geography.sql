-- uses: dated_employees, batch_geography
SELECT batchid, employeeid AS employee_id, firstname AS employee_first_name,
       middleinitial AS employee_middle_initial, lastname AS employee_last_name,
       day AS employee_birth_date, gender AS employee_gender, cityid AS employee_city_id,
       cityname AS employee_city_name, countryid AS employee_country_id,
       countrycode AS employee_country_code, countryname AS employee_country_name,
       hiredate AS employee_hire_date
FROM (
    SELECT DISTINCT ON (employeeid, batchid)
           employeeid, firstname, middleinitial, lastname, day, gender, cityid, hiredate, batchid
    FROM dated_employees
    WHERE employeeid IS NOT NULL AND NOT bad_date
    ORDER BY ALL
)
LEFT JOIN batch_geography USING (cityid, batchid)
