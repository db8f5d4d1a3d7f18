-- Casts to decimal, integer (truncating) and date.
SELECT ss_ticket_number, ss_item_sk, CAST(ss_quantity AS DECIMAL(10,2)) AS qty_dec, CAST(trunc(ss_sales_price) AS INTEGER) AS price_int,
  DATE '2000-01-01' AS epoch_2000 FROM store_sales
