-- Store customers NOT IN the returning customers (three-valued NOT IN).
SELECT DISTINCT ss_customer_sk AS customer_sk FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_customer_sk NOT IN (SELECT sr_customer_sk FROM store_returns)
