-- Cost sheet rows normalised and validated.
WITH c AS (
  SELECT sheet, row_no,
         regexp_replace(STYLE, '^\s+|\s+$', '', 'g') AS style,
         regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') AS colour,
         coalesce(regexp_replace(DIM, '^\s+|\s+$', '', 'g'), '') AS dim,
         CASE WHEN regexp_full_match(regexp_replace(COST, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(regexp_replace(COST, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS cost
  FROM cost_sheet
)
SELECT sheet, row_no, style, colour, dim, cost,
       coalesce(style <> '', false) AND coalesce(colour <> '', false) AND cost IS NOT NULL AS valid
FROM c
