-- List-price averages and counts of two quantity bands.
SELECT avg(ss_list_price) FILTER (WHERE ss_quantity BETWEEN 0 AND 5) AS b1_lp,
       count(ss_list_price) FILTER (WHERE ss_quantity BETWEEN 0 AND 5) AS b1_cnt,
       avg(ss_list_price) FILTER (WHERE ss_quantity BETWEEN 6 AND 10) AS b2_lp,
       count(ss_list_price) FILTER (WHERE ss_quantity BETWEEN 6 AND 10) AS b2_cnt
FROM store_sales
