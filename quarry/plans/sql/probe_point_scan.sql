-- All store_sales lines of item 1.
SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_quantity, ss_net_paid
FROM store_sales WHERE ss_item_sk = 1
