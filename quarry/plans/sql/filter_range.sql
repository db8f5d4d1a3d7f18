-- Lines priced 10 to 50 with fewer than 20 units.
SELECT ss_ticket_number, ss_item_sk, ss_quantity, ss_sales_price FROM store_sales WHERE ss_sales_price BETWEEN 10 AND 50 AND ss_quantity < 20
