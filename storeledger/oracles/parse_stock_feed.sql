-- Feed lines parsed into barcode and quantity, with the reject reason.
WITH f AS (
  SELECT file_name, line_no, CASE WHEN line = '' THEN []::VARCHAR[] ELSE string_split(line, ',') END AS fields
  FROM stock_feed
), p AS (
  SELECT file_name, line_no, fields,
         regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS barcode,
         CASE WHEN regexp_full_match(regexp_replace(fields[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(fields[2], '^\s+|\s+$', '', 'g') AS INTEGER) END AS q
  FROM f
)
SELECT file_name, line_no, barcode,
       CASE WHEN len(fields) >= 2 AND q IS NOT NULL THEN q END AS quantity,
       len(fields) >= 2 AND q IS NOT NULL AS accepted,
       CASE WHEN len(fields) < 2 THEN 'too_few_fields' WHEN q IS NULL THEN 'bad_quantity' END AS reason
FROM p
