-- Store lines that were never returned.
SELECT ss_ticket_number, ss_item_sk FROM store_sales s
WHERE NOT EXISTS (SELECT 1 FROM store_returns WHERE sr_item_sk = s.ss_item_sk AND sr_ticket_number = s.ss_ticket_number)
