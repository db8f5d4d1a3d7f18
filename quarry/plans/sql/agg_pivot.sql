-- Store sales per weekday as columns.
SELECT ss_store_sk, sum(CASE WHEN d_day_name = 'Sunday' THEN ss_sales_price END) AS Sunday, sum(CASE WHEN d_day_name = 'Monday' THEN ss_sales_price END) AS Monday, sum(CASE WHEN d_day_name = 'Tuesday' THEN ss_sales_price END) AS Tuesday, sum(CASE WHEN d_day_name = 'Wednesday' THEN ss_sales_price END) AS Wednesday, sum(CASE WHEN d_day_name = 'Thursday' THEN ss_sales_price END) AS Thursday, sum(CASE WHEN d_day_name = 'Friday' THEN ss_sales_price END) AS Friday, sum(CASE WHEN d_day_name = 'Saturday' THEN ss_sales_price END) AS Saturday FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk GROUP BY ss_store_sk
