-- Global 1-based position of every store_sales row by ticket then item.
SELECT row_number() OVER (ORDER BY ss_ticket_number, ss_item_sk) AS pos, ss_ticket_number, ss_item_sk, ss_net_paid
FROM store_sales
