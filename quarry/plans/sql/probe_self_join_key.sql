-- Ordered pairs of store_sales lines equal in item and ticket.
SELECT count(*) AS pairs
FROM store_sales a JOIN store_sales b ON a.ss_item_sk = b.ss_item_sk AND a.ss_ticket_number = b.ss_ticket_number
