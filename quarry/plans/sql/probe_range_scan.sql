-- Store sales lines with sale-day keys 2451180..2451269.
SELECT ss_sold_date_sk, ss_item_sk, ss_ticket_number, ss_sales_price, ss_net_profit
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451180 AND 2451269
