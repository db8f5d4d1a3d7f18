-- Days of 2000 shifted by days, months and a year.
SELECT d_date, d_date + 30 AS plus_30_days, d_date - 14 AS minus_14_days,
  CAST(d_date + INTERVAL 3 MONTH AS DATE) AS plus_3_months, CAST(d_date - INTERVAL 12 MONTH AS DATE) AS minus_1_year
FROM date_dim WHERE d_year = 2000
