-- Typed rows of the good web-return export lines.
WITH wr_split AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), '|') AS p0
  FROM web_return_lines
),
wr_fields AS (
  SELECT file_name, line_no, CASE WHEN p0[-1] = '' THEN p0[1:len(p0) - 1] ELSE p0 END AS f
  FROM wr_split
),
wr AS (
  SELECT
    TRY_CAST(NULLIF(trim(f[1]), '') AS BIGINT) AS wr_returned_date_sk,
    TRY_CAST(NULLIF(trim(f[2]), '') AS BIGINT) AS wr_returned_time_sk,
    TRY_CAST(NULLIF(trim(f[3]), '') AS BIGINT) AS wr_item_sk,
    TRY_CAST(NULLIF(trim(f[4]), '') AS BIGINT) AS wr_refunded_customer_sk,
    TRY_CAST(NULLIF(trim(f[5]), '') AS BIGINT) AS wr_refunded_cdemo_sk,
    TRY_CAST(NULLIF(trim(f[6]), '') AS BIGINT) AS wr_refunded_hdemo_sk,
    TRY_CAST(NULLIF(trim(f[7]), '') AS BIGINT) AS wr_refunded_addr_sk,
    TRY_CAST(NULLIF(trim(f[8]), '') AS BIGINT) AS wr_returning_customer_sk,
    TRY_CAST(NULLIF(trim(f[9]), '') AS BIGINT) AS wr_returning_cdemo_sk,
    TRY_CAST(NULLIF(trim(f[10]), '') AS BIGINT) AS wr_returning_hdemo_sk,
    TRY_CAST(NULLIF(trim(f[11]), '') AS BIGINT) AS wr_returning_addr_sk,
    TRY_CAST(NULLIF(trim(f[12]), '') AS BIGINT) AS wr_web_page_sk,
    TRY_CAST(NULLIF(trim(f[13]), '') AS BIGINT) AS wr_reason_sk,
    TRY_CAST(NULLIF(trim(f[14]), '') AS BIGINT) AS wr_order_number,
    TRY_CAST(NULLIF(trim(f[15]), '') AS INTEGER) AS wr_return_quantity,
    TRY_CAST(NULLIF(trim(f[16]), '') AS DECIMAL(7,2)) AS wr_return_amt,
    TRY_CAST(NULLIF(trim(f[17]), '') AS DECIMAL(7,2)) AS wr_return_tax,
    TRY_CAST(NULLIF(trim(f[18]), '') AS DECIMAL(7,2)) AS wr_return_amt_inc_tax,
    TRY_CAST(NULLIF(trim(f[19]), '') AS DECIMAL(7,2)) AS wr_fee,
    TRY_CAST(NULLIF(trim(f[20]), '') AS DECIMAL(7,2)) AS wr_return_ship_cost,
    TRY_CAST(NULLIF(trim(f[21]), '') AS DECIMAL(7,2)) AS wr_refunded_cash,
    TRY_CAST(NULLIF(trim(f[22]), '') AS DECIMAL(7,2)) AS wr_reversed_charge,
    TRY_CAST(NULLIF(trim(f[23]), '') AS DECIMAL(7,2)) AS wr_account_credit,
    TRY_CAST(NULLIF(trim(f[24]), '') AS DECIMAL(7,2)) AS wr_net_loss
  FROM wr_fields
  WHERE len(f) = 24 AND trim(f[3]) <> '' AND trim(f[14]) <> ''
    AND (trim(f[1]) = '' OR (regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL))
    AND (trim(f[2]) = '' OR (regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL))
    AND (trim(f[3]) = '' OR (regexp_full_match(trim(f[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL))
    AND (trim(f[4]) = '' OR (regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL))
    AND (trim(f[5]) = '' OR (regexp_full_match(trim(f[5]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[5]) AS BIGINT) IS NOT NULL))
    AND (trim(f[6]) = '' OR (regexp_full_match(trim(f[6]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[6]) AS BIGINT) IS NOT NULL))
    AND (trim(f[7]) = '' OR (regexp_full_match(trim(f[7]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[7]) AS BIGINT) IS NOT NULL))
    AND (trim(f[8]) = '' OR (regexp_full_match(trim(f[8]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[8]) AS BIGINT) IS NOT NULL))
    AND (trim(f[9]) = '' OR (regexp_full_match(trim(f[9]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[9]) AS BIGINT) IS NOT NULL))
    AND (trim(f[10]) = '' OR (regexp_full_match(trim(f[10]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[10]) AS BIGINT) IS NOT NULL))
    AND (trim(f[11]) = '' OR (regexp_full_match(trim(f[11]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[11]) AS BIGINT) IS NOT NULL))
    AND (trim(f[12]) = '' OR (regexp_full_match(trim(f[12]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[12]) AS BIGINT) IS NOT NULL))
    AND (trim(f[13]) = '' OR (regexp_full_match(trim(f[13]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[13]) AS BIGINT) IS NOT NULL))
    AND (trim(f[14]) = '' OR (regexp_full_match(trim(f[14]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[14]) AS BIGINT) IS NOT NULL))
    AND (trim(f[15]) = '' OR (regexp_full_match(trim(f[15]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[15]) AS INTEGER) IS NOT NULL))
    AND (trim(f[16]) = '' OR (regexp_full_match(trim(f[16]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[16]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[17]) = '' OR (regexp_full_match(trim(f[17]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[17]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[18]) = '' OR (regexp_full_match(trim(f[18]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[18]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[19]) = '' OR (regexp_full_match(trim(f[19]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[19]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[20]) = '' OR (regexp_full_match(trim(f[20]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[20]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[21]) = '' OR (regexp_full_match(trim(f[21]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[21]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[22]) = '' OR (regexp_full_match(trim(f[22]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[22]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[23]) = '' OR (regexp_full_match(trim(f[23]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[23]) AS DECIMAL(7,2)) IS NOT NULL))
    AND (trim(f[24]) = '' OR (regexp_full_match(trim(f[24]), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(trim(f[24]) AS DECIMAL(7,2)) IS NOT NULL))
)
SELECT * FROM wr
