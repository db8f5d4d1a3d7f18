-- Lines without a customer but with a store.
SELECT ss_ticket_number, ss_item_sk, ss_store_sk FROM store_sales WHERE ss_customer_sk IS NULL AND ss_store_sk IS NOT NULL
