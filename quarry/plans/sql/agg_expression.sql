-- Sum of a ten-term money expression.
SELECT sum(ss_wholesale_cost + ss_list_price + ss_sales_price + ss_ext_discount_amt + ss_ext_sales_price + ss_ext_wholesale_cost + ss_ext_list_price + ss_ext_tax + ss_coupon_amt + ss_net_paid) AS total FROM store_sales
