-- Store lines of 2000 joined to the calendar and item dimensions.
SELECT ss_ticket_number, ss_item_sk, d_date, i_brand, ss_net_paid
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
WHERE d_year = 2000
