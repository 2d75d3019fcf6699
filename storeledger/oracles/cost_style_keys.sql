-- Catalog style-colour key and dimension of each cost sheet row.
WITH keyed AS (
  SELECT sheet, row_no, COST,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(STYLE, '^\s+|\s+$', '', 'g'), '^W', ''), 'W$', ''), 'WC$', '') AS s0,
         regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') AS c0,
         coalesce(regexp_replace(DIM, '^\s+|\s+$', '', 'g'), '') AS dim
  FROM cost_sheet
  WHERE regexp_replace(STYLE, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') <> ''
), k AS (
  SELECT sheet, row_no, COST, dim,
         CASE WHEN regexp_matches(s0, '-[12]F$') THEN regexp_replace(s0, '-[12]F$', '-5')
              ELSE regexp_replace(s0, '-[12]$', '') END
         || '-' || CASE WHEN length(c0) < 3 THEN lpad(c0, 3, '0') ELSE c0 END AS key
  FROM keyed
)
SELECT sheet, row_no, key, dim FROM k
