-- Item price, cost, class, category and manager as one feature vector; incomplete rows skipped.
SELECT i_item_sk,
       [CAST(i_current_price AS DOUBLE), CAST(i_wholesale_cost AS DOUBLE), CAST(i_class_id AS DOUBLE),
        CAST(i_category_id AS DOUBLE), CAST(i_manager_id AS DOUBLE)] AS features
FROM item
WHERE i_current_price IS NOT NULL AND i_wholesale_cost IS NOT NULL AND i_class_id IS NOT NULL
  AND i_category_id IS NOT NULL AND i_manager_id IS NOT NULL
