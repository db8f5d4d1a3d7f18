-- Store lines with their item category.
SELECT ss_ticket_number, ss_item_sk, i_category FROM store_sales JOIN item ON ss_item_sk = i_item_sk
