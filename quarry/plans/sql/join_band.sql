-- Items whose mean web unit price is within 10% of their mean store unit price.
SELECT item, store_price, web_price
FROM (SELECT ss_item_sk AS item, CAST(avg(ss_sales_price) AS DOUBLE) AS store_price FROM store_sales GROUP BY ss_item_sk) s
JOIN (SELECT ws_item_sk AS w_item, CAST(avg(ws_sales_price) AS DOUBLE) AS web_price FROM web_sales GROUP BY ws_item_sk) w
ON item = w_item AND web_price BETWEEN store_price * 0.9 AND store_price * 1.1
