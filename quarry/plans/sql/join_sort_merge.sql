-- Sale and return lines matched on item and ticket.
SELECT count(*) AS matched FROM store_sales JOIN store_returns ON ss_item_sk = sr_item_sk AND ss_ticket_number = sr_ticket_number
