-- Store customers who also bought on the web or returned something.
SELECT DISTINCT ss_customer_sk AS customer_sk FROM store_sales s
WHERE ss_customer_sk IS NOT NULL AND (EXISTS (SELECT 1 FROM web_sales WHERE ws_bill_customer_sk = s.ss_customer_sk)
   OR EXISTS (SELECT 1 FROM store_returns WHERE sr_customer_sk = s.ss_customer_sk))
