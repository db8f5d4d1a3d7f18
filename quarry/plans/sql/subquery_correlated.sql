-- Lines above 1.2 times their item's mean quantity.
SELECT ss_ticket_number, ss_item_sk, ss_quantity FROM store_sales s
WHERE ss_quantity > 1.2 * (SELECT avg(ss_quantity) FROM store_sales x WHERE x.ss_item_sk = s.ss_item_sk)
