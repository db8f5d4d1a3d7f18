-- Distinct store and promotion pairs.
SELECT DISTINCT ss_store_sk, ss_promo_sk FROM store_sales
