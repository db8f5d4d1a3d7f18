-- Ten lines with the largest net paid.
SELECT ss_ticket_number, ss_item_sk, ss_net_paid FROM store_sales ORDER BY ss_net_paid DESC NULLS LAST, ss_ticket_number, ss_item_sk LIMIT 10
