-- item with decimals as doubles and dates as yyyy-MM-dd text.
SELECT i_item_sk, i_item_id,
       CAST(i_rec_start_date AS VARCHAR) AS i_rec_start_date,
       CAST(i_rec_end_date AS VARCHAR) AS i_rec_end_date,
       i_item_desc,
       CAST(i_current_price AS DOUBLE) AS i_current_price,
       CAST(i_wholesale_cost AS DOUBLE) AS i_wholesale_cost,
       i_brand_id, i_brand, i_class_id, i_class, i_category_id, i_category, i_manufact_id, i_manufact,
       i_size, i_color, i_units, i_manager_id, i_product_name
FROM item
