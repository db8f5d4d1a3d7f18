-- Lines whose ticket is a multiple of none of 100, 101, 102 and 103.
SELECT ss_ticket_number, ss_item_sk FROM store_sales WHERE ss_ticket_number % 100 <> 0 AND ss_ticket_number % 101 <> 0 AND ss_ticket_number % 102 <> 0 AND ss_ticket_number % 103 <> 0
