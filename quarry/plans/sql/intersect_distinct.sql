-- Customer keys present in both channels.
SELECT ss_customer_sk AS customer_sk FROM store_sales INTERSECT SELECT ws_bill_customer_sk AS customer_sk FROM web_sales
