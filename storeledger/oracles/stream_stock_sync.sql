-- Streamed stock settings: the last accepted line for each matched item over all drops.
WITH accepted AS (
  SELECT s.file_name, s.file_time, s.line_no,
         regexp_replace(string_split(s.line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         TRY_CAST(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity
  FROM stock_feed s
  WHERE s.line <> '' AND len(string_split(s.line, ',')) >= 2
    AND regexp_full_match(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
), cat AS (SELECT DISTINCT * FROM variants), m AS (
  SELECT c.inventory_item_id, a.barcode, a.quantity, a.file_name, a.file_time
  FROM accepted a JOIN cat c ON c.barcode = a.barcode
  QUALIFY row_number() OVER (PARTITION BY c.inventory_item_id ORDER BY a.file_time DESC, a.file_name DESC, a.line_no DESC) = 1
), loc AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS location_id FROM control_lists
  WHERE list_name = 'locations' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
  ORDER BY line_no LIMIT 1
)
SELECT inventory_item_id, (SELECT location_id FROM loc) AS location_id, barcode, quantity, file_name, file_time FROM m
