-- Tickets with more than 10 units.
SELECT ss_ticket_number, sum(ss_quantity) AS units FROM store_sales GROUP BY ss_ticket_number HAVING sum(ss_quantity) > 10
