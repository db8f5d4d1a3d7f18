-- Every store with its returns for reasons below 10.
SELECT s_store_sk, count(sr_item_sk) AS returns FROM store LEFT JOIN store_returns ON s_store_sk = sr_store_sk AND sr_reason_sk < 10 GROUP BY s_store_sk
