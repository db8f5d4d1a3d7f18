-- Distinct customer keys of both channels.
SELECT ss_customer_sk AS customer_sk FROM store_sales UNION SELECT ws_bill_customer_sk AS customer_sk FROM web_sales
