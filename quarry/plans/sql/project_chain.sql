-- Item key plus four, per store sales line.
SELECT ss_ticket_number, ss_item_sk, ss_item_sk + 4 AS item_plus_4 FROM store_sales
