-- uses: load_dim_customer
SELECT * FROM load_dim_customer
