-- Absolute stock settings from the newest drop for every item carrying each fed barcode.
WITH accepted AS (
  SELECT s.file_name, s.file_time, s.line_no,
         regexp_replace(string_split(s.line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         TRY_CAST(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity
  FROM stock_feed s
  WHERE s.line <> '' AND len(string_split(s.line, ',')) >= 2
    AND regexp_full_match(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
), d AS (
  SELECT * FROM accepted WHERE file_time = (SELECT max(file_time) FROM stock_feed)
), w AS (
  SELECT barcode, quantity FROM d
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY file_name DESC, line_no DESC) = 1
), cat AS (SELECT DISTINCT * FROM variants), loc AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS location_id FROM control_lists
  WHERE list_name = 'locations' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
  ORDER BY line_no LIMIT 1
)
SELECT c.inventory_item_id, (SELECT location_id FROM loc) AS location_id, w.barcode, w.quantity,
       c.inventory_quantity AS previous_quantity, w.quantity - c.inventory_quantity AS delta,
       'correction' AS reason, 'logistics://update/' || w.barcode AS reference_uri
FROM w JOIN cat c ON c.barcode = w.barcode
