-- The running month's units per carried barcode: mean of the last three complete months of active-line units.
WITH cur AS (
  SELECT * FROM store_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT substr(created_at, 1, 7) AS month, unnest(line_items) AS li FROM cur
), monthly AS (
  SELECT regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g') AS barcode, month, sum(li.current_quantity) AS units
  FROM lines
  WHERE coalesce(li.current_quantity, 0) > 0
    AND coalesce(regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1, 2
), bounds AS (
  SELECT strftime(make_timestamp(epoch_us(max(landed_at))) - INTERVAL 1 MONTH, '%Y-%m') AS last_month FROM store_orders
), b AS (
  SELECT last_month,
         strftime(CAST(last_month || '-01' AS DATE) - INTERVAL 2 MONTH, '%Y-%m') AS first_month,
         strftime(CAST(last_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month
  FROM bounds
), f AS (
  SELECT m.barcode, b.forecast_month,
         CAST(sum(m.units) / 3 AS DECIMAL(18,2)) AS forecast_units,
         CAST(sum(CASE WHEN m.month = b.last_month THEN m.units ELSE 0 END) AS BIGINT) AS last_month_units
  FROM monthly m, b
  WHERE m.month >= b.first_month AND m.month <= b.last_month
  GROUP BY 1, 2
), accepted AS (
  SELECT file_name, file_time, line_no,
         regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         TRY_CAST(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity
  FROM stock_feed
  WHERE line <> '' AND len(string_split(line, ',')) >= 2
    AND regexp_full_match(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
), on_hand AS (
  SELECT barcode, quantity AS on_hand FROM accepted WHERE quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1
), carried AS (
  SELECT DISTINCT regexp_replace(barcode, '^\s+|\s+$', '', 'g') AS barcode FROM variants
  WHERE coalesce(regexp_replace(barcode, '^\s+|\s+$', '', 'g'), '') <> ''
)
SELECT f.barcode, f.forecast_month, f.forecast_units, f.last_month_units, o.on_hand,
       CAST(greatest(ceil(f.forecast_units - coalesce(o.on_hand, 0)), 0) AS BIGINT) AS replenish_units
FROM f JOIN carried c ON c.barcode = f.barcode LEFT JOIN on_hand o ON o.barcode = f.barcode
