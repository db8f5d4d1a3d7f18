-- Rounding, absolute value, modulo and a safe division.
SELECT ss_ticket_number, ss_item_sk, round(CAST(ss_net_profit AS DOUBLE) / 3, 2) AS third, abs(ss_net_profit) AS magnitude,
  ss_ticket_number % 7 AS mod7, CASE WHEN ss_quantity = 0 THEN NULL ELSE ss_net_profit / ss_quantity END AS per_unit
FROM store_sales
