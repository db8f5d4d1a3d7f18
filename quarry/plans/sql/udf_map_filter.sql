-- Net paid per unit of lines with more than 10 units.
SELECT ss_ticket_number, ss_item_sk, CAST(ss_net_paid AS DOUBLE) / ss_quantity AS per_unit FROM store_sales WHERE ss_quantity > 10
