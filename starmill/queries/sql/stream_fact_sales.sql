-- uses: load_fact_sales
SELECT * FROM load_fact_sales
