-- Quantity band and store label per line.
SELECT ss_ticket_number, ss_item_sk,
  CASE WHEN ss_quantity < 20 THEN 'small' WHEN ss_quantity < 60 THEN 'medium' WHEN ss_quantity IS NOT NULL THEN 'large' END AS size_band,
  CASE ss_store_sk WHEN 1 THEN 'first' WHEN 2 THEN 'second' ELSE 'other' END AS store_label
FROM store_sales
