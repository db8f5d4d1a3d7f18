-- Defaults for missing customer and price.
SELECT ss_ticket_number, ss_item_sk, coalesce(ss_customer_sk, -1) AS customer_sk, coalesce(ss_sales_price, 0) AS sales_price FROM store_sales
