-- Accepted lines of the newest drop whose barcode no catalog variant carries.
WITH a AS (
  SELECT file_name, line_no,
         regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         TRY_CAST(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity
  FROM stock_feed
  WHERE file_time = (SELECT max(file_time) FROM stock_feed)
    AND line <> '' AND len(string_split(line, ',')) >= 2
    AND regexp_full_match(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
)
SELECT file_name, line_no, barcode, quantity FROM a
WHERE quantity IS NOT NULL AND barcode NOT IN (SELECT barcode FROM variants WHERE barcode IS NOT NULL)
