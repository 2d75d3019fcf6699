-- Each barcode's fed quantity against the immediately preceding drop.
WITH accepted AS (
  SELECT s.file_name, s.file_time, s.line_no,
         regexp_replace(string_split(s.line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         TRY_CAST(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity
  FROM stock_feed s
  WHERE s.line <> '' AND len(string_split(s.line, ',')) >= 2
    AND regexp_full_match(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(string_split(s.line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
), q AS (
  SELECT file_time, barcode, quantity FROM accepted
  QUALIFY row_number() OVER (PARTITION BY file_time, barcode ORDER BY file_name DESC, line_no DESC) = 1
), drops AS (
  SELECT file_time, lag(file_time) OVER (ORDER BY file_time) AS prev_time
  FROM (SELECT DISTINCT file_time FROM stock_feed)
)
SELECT q.file_time, q.barcode, q.quantity, p.quantity AS previous_quantity, q.quantity - p.quantity AS change
FROM q JOIN drops d ON q.file_time = d.file_time
LEFT JOIN q p ON p.file_time = d.prev_time AND p.barcode = q.barcode
