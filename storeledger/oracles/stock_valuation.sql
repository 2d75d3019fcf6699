-- Stock of the newest drop at the last matching unit cost of each barcode's first variant.
WITH newest AS (
  SELECT *, regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS q
  FROM stock_feed WHERE line LIKE '%,%' AND file_time = (SELECT max(file_time) FROM stock_feed)
), stock AS (
  SELECT barcode, TRY_CAST(q AS INTEGER) AS quantity FROM newest
  WHERE barcode <> '' AND regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY file_name DESC, line_no DESC) = 1
), keyed AS (
  SELECT sheet, row_no, regexp_replace(COST, '^\s+|\s+$', '', 'g') AS cost_text,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(STYLE, '^\s+|\s+$', '', 'g'), '^W', ''), 'W$', ''), 'WC$', '') AS s0,
         regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') AS c0, coalesce(regexp_replace(DIM, '^\s+|\s+$', '', 'g'), '') AS dim
  FROM cost_sheet
  WHERE regexp_replace(STYLE, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') <> ''
), costs AS (
  SELECT sheet, row_no, dim, TRY_CAST(cost_text AS DECIMAL(18,2)) AS cost,
         CASE WHEN regexp_matches(s0, '-[12]F$') THEN regexp_replace(s0, '-[12]F$', '-5')
              ELSE regexp_replace(s0, '-[12]$', '') END
         || '-' || CASE WHEN length(c0) < 3 THEN lpad(c0, 3, '0') ELSE c0 END AS key
  FROM keyed WHERE regexp_full_match(cost_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
), cat AS (SELECT DISTINCT * FROM variants), unit_costs AS (
  SELECT c.variant_id, k.cost AS unit_cost
  FROM costs k JOIN cat c ON starts_with(c.sku, k.key || '-') AND len(string_split(c.sku, '-')) >= 3
   AND ends_with(string_split(c.sku, '-')[-1], k.dim)
  QUALIFY row_number() OVER (PARTITION BY c.variant_id ORDER BY sheet DESC, row_no DESC) = 1
), firsts AS (
  SELECT barcode, variant_id FROM cat QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY product_id, variant_id) = 1
)
SELECT barcode, quantity, variant_id, unit_cost, CAST(quantity * unit_cost AS DECIMAL(18,2)) AS value,
       CASE WHEN variant_id IS NULL THEN 'unknown_barcode' WHEN unit_cost IS NULL THEN 'no_cost' ELSE 'valued' END AS status
FROM stock LEFT JOIN firsts USING (barcode) LEFT JOIN unit_costs USING (variant_id)
