-- Rows, rows with a customer, and distinct customers.
SELECT count(*) AS rows, count(ss_customer_sk) AS with_customer, count(DISTINCT ss_customer_sk) AS customers FROM store_sales
