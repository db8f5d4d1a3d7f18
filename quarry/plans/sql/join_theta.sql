-- Returns made more than 30 days after the sale.
SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, sr_returned_date_sk FROM store_sales JOIN store_returns
ON ss_item_sk = sr_item_sk AND ss_ticket_number = sr_ticket_number AND sr_returned_date_sk > ss_sold_date_sk + 30
