-- The facts when the files of "chosen_batches" take the place of the raw tables.
-- uses: raw_sales=filed_sales, raw_products=filed_products, raw_employees=filed_employees
-- uses: raw_customers=filed_customers, raw_categories=filed_categories, raw_cities=filed_cities
-- uses: raw_countries=filed_countries, load_fact_sales
SELECT * FROM load_fact_sales
