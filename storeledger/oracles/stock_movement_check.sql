-- Stock change of each barcode between neighbouring drops, against units sold and returned in between.
WITH accepted AS (
  SELECT *, regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS barcode,
         regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS q
  FROM stock_feed WHERE line LIKE '%,%'
), fed AS (
  SELECT file_time, barcode, TRY_CAST(q AS INTEGER) AS quantity FROM accepted
  WHERE barcode <> '' AND regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_time, barcode ORDER BY file_name DESC, line_no DESC) = 1
), drops AS (
  SELECT file_time, lag(file_time) OVER (ORDER BY file_time) AS earlier FROM (SELECT DISTINCT file_time FROM stock_feed)
), lines AS (
  SELECT CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS t, unnest(line_items) AS line FROM (
    SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
  ) WHERE financial_status IS DISTINCT FROM 'VOIDED'
), refunds AS (
  SELECT unnest(refunds) AS r FROM refund_docs
  UNION ALL SELECT unnest(flatten(list_transform("returns", lambda x: x.refunds))) FROM refund_docs
), returned AS (
  SELECT CAST(r.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS t, unnest(r.lines) AS line
  FROM (SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY r.id) = 1) WHERE r.created_at IS NOT NULL
), events AS (
  SELECT t, regexp_replace(line.variant.barcode, '^\s+|\s+$', '', 'g') AS barcode, line.quantity AS sold, 0 AS back FROM lines
  UNION ALL SELECT t, regexp_replace(line.variant.barcode, '^\s+|\s+$', '', 'g'), 0, line.quantity FROM returned
), spans AS (
  SELECT n.file_time, d.earlier, n.barcode, o.quantity AS opening_quantity, n.quantity AS closing_quantity
  FROM fed n JOIN drops d USING (file_time) JOIN fed o ON o.file_time = d.earlier AND o.barcode = n.barcode
), summed AS (
  SELECT s.*, coalesce(sum(e.sold), 0) AS units_sold, coalesce(sum(e.back), 0) AS units_returned
  FROM spans s
  LEFT JOIN events e ON e.barcode = s.barcode
    AND e.t > s.earlier AT TIME ZONE 'UTC' AND e.t <= s.file_time AT TIME ZONE 'UTC'
  GROUP BY s.file_time, s.earlier, s.barcode, s.opening_quantity, s.closing_quantity
)
SELECT file_time, barcode, opening_quantity, closing_quantity, units_sold, units_returned,
       closing_quantity - (opening_quantity - units_sold + units_returned) AS unexplained
FROM summed
