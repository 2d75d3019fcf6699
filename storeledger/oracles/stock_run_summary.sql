-- Per drop: its files, accepted lines no variant carries and rejected lines (newest drop).
WITH a AS (
  SELECT file_name, line_no,
         regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         TRY_CAST(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity
  FROM stock_feed
  WHERE file_time = (SELECT max(file_time) FROM stock_feed)
    AND line <> '' AND len(string_split(line, ',')) >= 2
    AND regexp_full_match(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
), d AS (
  SELECT * FROM stock_feed WHERE file_time = (SELECT max(file_time) FROM stock_feed)
), parsed AS (
  SELECT file_time,
         line <> '' AND len(string_split(line, ',')) >= 2
           AND regexp_full_match(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
           AND TRY_CAST(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL AS ok
  FROM d
), miss AS (
  SELECT count(*) AS n FROM a
  WHERE quantity IS NOT NULL AND barcode NOT IN (SELECT barcode FROM variants WHERE barcode IS NOT NULL)
)
SELECT file_time, list_sort(list_distinct(list(file_name))) AS files,
       (SELECT n FROM miss) AS missing_count,
       (SELECT count(*) FROM parsed WHERE NOT ok) AS rejected_count
FROM d GROUP BY file_time
