-- Bucket of each store line's net payment for splits -inf, 0, 100, 1000, 10000, +inf.
SELECT ss_ticket_number, ss_item_sk, ss_net_paid,
       CASE WHEN ss_net_paid < 0 THEN 0.0 WHEN ss_net_paid < 100 THEN 1.0 WHEN ss_net_paid < 1000 THEN 2.0
            WHEN ss_net_paid < 10000 THEN 3.0 ELSE 4.0 END AS bucket
FROM store_sales
WHERE ss_net_paid IS NOT NULL
