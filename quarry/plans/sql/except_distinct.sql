-- Store customer keys absent from the web.
SELECT ss_customer_sk AS customer_sk FROM store_sales EXCEPT SELECT ws_bill_customer_sk AS customer_sk FROM web_sales
