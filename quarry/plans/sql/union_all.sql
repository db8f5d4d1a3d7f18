-- Store and web customer keys, all rows.
SELECT ss_customer_sk AS customer_sk FROM store_sales UNION ALL SELECT ws_bill_customer_sk AS customer_sk FROM web_sales
