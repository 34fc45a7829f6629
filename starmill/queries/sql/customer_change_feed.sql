-- uses: load_dim_customer
SELECT customer_id, start_date AS change_date, attribute, lag(value) OVER history AS old_value,
       value AS new_value
FROM (
    SELECT customer_id, start_date, COLUMNS('^customer_[^i].*')::TEXT FROM load_dim_customer
) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS('^customer_[^i].*')))
WINDOW history AS (PARTITION BY customer_id, attribute ORDER BY start_date)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
