-- Stores whose revenue equals the largest store revenue.
WITH revenue AS (SELECT ss_store_sk, sum(ss_ext_sales_price) AS revenue FROM store_sales GROUP BY ss_store_sk)
SELECT * FROM revenue WHERE revenue = (SELECT max(revenue) FROM revenue)
