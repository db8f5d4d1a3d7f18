-- All store_sales rows and those with quantity above 50.
SELECT count(*) AS total_rows, count(*) FILTER (WHERE ss_quantity > 50) AS filtered_rows
FROM store_sales
