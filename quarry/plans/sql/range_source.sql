-- Integers 0 to n-1, n the store_sales row count.
SELECT range AS id FROM range((SELECT count(*) FROM store_sales))
