-- The item of each store's smallest ticket (smallest item on ties).
SELECT ss_store_sk, arg_min(ss_item_sk, [ss_ticket_number, ss_item_sk]) AS first_item FROM store_sales GROUP BY ss_store_sk
