-- Every store with its return count.
SELECT s_store_sk, coalesce(returns, 0) AS returns
FROM (SELECT sr_store_sk, count(*) AS returns FROM store_returns GROUP BY sr_store_sk) r RIGHT JOIN store ON sr_store_sk = s_store_sk
